SELECT run_id, threshold, tp / (tp + fp) AS precision, tp / nullif(positives, 0) AS recall,
       2 * nullif(tp, 0) / (tp + fp + positives) AS f1
FROM run_curves
