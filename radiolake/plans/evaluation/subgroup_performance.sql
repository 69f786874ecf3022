WITH entries AS (
    SELECT run_id, label, score, unnest(['gender', 'view', 'age_band']) AS attribute,
           unnest([gender, view_position,
                   IF(age BETWEEN 0 AND 100, (age // 10 * 10)::VARCHAR, NULL)]) AS value
    FROM usable_scores JOIN full_images USING (image_id)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, attribute, value ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, attribute, value, score) - 1) / 2 AS midrank
    FROM entries
)
SELECT run_id, attribute, value, count(*) AS n, sum(label)::BIGINT AS positives,
       avg((score > 0.35)::INTEGER) FILTER (label = 1) AS sensitivity,
       avg((score <= 0.35)::INTEGER) FILTER (label = 0) AS specificity,
       (sum(midrank * label) - positives * (positives + 1) / 2)
       / nullif(positives * (n - positives), 0) AS roc_auc
FROM ranked
WHERE value IS NOT NULL
GROUP BY run_id, attribute, value
