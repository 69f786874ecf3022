WITH measured AS (
    SELECT run_id, count(*) AS counted, -avg(label * ln(p) + (1 - label) * ln(1 - p)) AS loss,
           avg(((score > 0.5) = (label = 1))::INTEGER) AS accuracy
    FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM usable_scores)
    GROUP BY run_id
)
SELECT run_id, coalesce(counted, 0) AS n, logged - coalesce(counted, 0) AS skipped, loss, accuracy
FROM (SELECT run_id, count(*) AS logged FROM predictions GROUP BY run_id)
LEFT JOIN measured USING (run_id)
