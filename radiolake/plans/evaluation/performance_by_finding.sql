WITH entries AS (
    SELECT run_id, label, score, unnest(findings) AS finding
    FROM usable_scores JOIN full_images USING (image_id)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_id, finding ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, finding, score) - 1) / 2 AS midrank
    FROM entries
)
SELECT run_id, finding, count(*) AS n, sum(label)::BIGINT AS positives,
       avg((score > 0.35)::INTEGER) FILTER (label = 1) AS sensitivity,
       avg((score <= 0.35)::INTEGER) FILTER (label = 0) AS specificity,
       (sum(midrank * label) - positives * (positives + 1) / 2)
       / nullif(positives * (n - positives), 0) AS roc_auc
FROM ranked
WHERE finding <> 'Pneumonia'
GROUP BY run_id, finding
