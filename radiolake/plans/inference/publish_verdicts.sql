SELECT run_id, image_id, score, IF(score > 0.32, 'positive', 'negative') AS verdict, scored_at
FROM predictions
WHERE image_id IS NOT NULL AND isfinite(score) AND score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY run_id, image_id ORDER BY scored_at DESC, score DESC) = 1
