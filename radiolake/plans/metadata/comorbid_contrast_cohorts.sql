WITH entries AS (SELECT unnest(findings) AS cohort, image_id, has_pneumonia FROM full_adults),
companions AS (
    SELECT cohort, (row_number() OVER (ORDER BY count(*) DESC, cohort))::INTEGER AS cohort_rank
    FROM entries
    WHERE has_pneumonia = 1 AND cohort NOT IN ('Pneumonia', 'No Finding')
    GROUP BY cohort
    QUALIFY cohort_rank <= 5
)
SELECT cohort, image_id, cohort_rank
FROM entries JOIN companions USING (cohort)
WHERE has_pneumonia = 0
UNION ALL
SELECT cohort, image_id, 0 FROM entries WHERE cohort = 'Pneumonia'
