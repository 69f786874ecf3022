WITH members AS (
    SELECT 'all' AS cohort, image_id, finding_labels FROM sample_adults
    UNION ALL
    SELECT unnest(list_intersect(findings, ['Pneumonia', 'No Finding', 'Hernia'])), image_id,
           finding_labels
    FROM sample_adults
)
SELECT cohort, (row_number() OVER (PARTITION BY cohort ORDER BY image_id))::INTEGER AS place,
       image_id, finding_labels, path
FROM members LEFT JOIN image_files USING (image_id)
QUALIFY place <= 20
