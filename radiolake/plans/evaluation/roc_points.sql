SELECT run_id, threshold, tp, fp, tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM run_curves
