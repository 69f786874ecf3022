WITH mistakes AS (
    SELECT run_id, 'false_positive' AS outcome, image_id, max(score) AS score, -max(score) AS rank
    FROM usable_scores WHERE label = 0 AND score > 0.35 GROUP BY run_id, image_id
    UNION ALL
    SELECT run_id, 'false_negative', image_id, min(score), min(score)
    FROM usable_scores WHERE label = 1 AND score <= 0.35 GROUP BY run_id, image_id
)
SELECT run_id, outcome,
       (row_number() OVER (PARTITION BY run_id, outcome ORDER BY rank, image_id))::INTEGER AS place,
       image_id, score
FROM mistakes
WHERE image_id IS NOT NULL
QUALIFY place <= 50
