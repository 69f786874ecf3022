SELECT run_id, threshold, 2 * tp / (tp + fp + positives) AS f1, tp / (tp + fp) AS precision,
       tp / positives AS recall
FROM run_curves
WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) = 1
