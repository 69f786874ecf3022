SELECT run_id, positives + negatives AS n, positives,
       sum(pos * (negatives - fp + neg / 2)) OVER whole
       / nullif(positives * negatives, 0) AS roc_auc,
       sum(pos * tp / (tp + fp)) OVER whole / nullif(positives, 0) AS average_precision,
       threshold, tp / (tp + fp) AS precision, tp / nullif(positives, 0) AS recall,
       2 * nullif(tp, 0) / (tp + fp + positives) AS f1
FROM run_curves
WINDOW whole AS (PARTITION BY run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY abs(threshold - 0.35), threshold) = 1
