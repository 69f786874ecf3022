WITH counted AS (
    SELECT * FROM usable_scores WHERE image_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, image_id
                               ORDER BY scored_at DESC, score DESC, label DESC) = 1
),
baseline AS (
    SELECT run_id AS baseline_run FROM counted GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1
),
shared AS (
    SELECT own.run_id, image_id, label, own.score, base.score AS base_score,
           (own.score > 0.35)::INTEGER = label AS is_right,
           (base.score > 0.35)::INTEGER = label AS base_is_right
    FROM counted own JOIN counted base USING (image_id, label)
    JOIN baseline ON base.run_id = baseline_run
),
placements AS (
    SELECT one.run_id, one.image_id, one.label,
           avg(0.5 + sign(one.score - other.score) * (one.label - 0.5)::DOUBLE) AS own,
           avg(0.5 + sign(one.base_score - other.base_score) * (one.label - 0.5)::DOUBLE) AS base
    FROM shared one JOIN shared other ON one.run_id = other.run_id AND one.label <> other.label
    GROUP BY ALL
)
SELECT run_id, baseline_run, count(image_id) AS n, count(*) FILTER (label = 1) AS positives,
       avg(own) FILTER (label = 1) AS roc_auc,
       avg(base) FILTER (label = 1) AS baseline_auc,
       sqrt(var_samp(own - base) FILTER (label = 1) / count(*) FILTER (label = 1)
            + var_samp(own - base) FILTER (label = 0) / count(*) FILTER (label = 0)) AS std_error,
       count(*) FILTER (is_right AND NOT base_is_right) AS gained,
       count(*) FILTER (base_is_right AND NOT is_right) AS lost
FROM (SELECT DISTINCT run_id, baseline_run FROM counted JOIN baseline ON run_id <> baseline_run)
LEFT JOIN shared USING (run_id)
LEFT JOIN placements USING (run_id, image_id, label)
GROUP BY run_id, baseline_run
