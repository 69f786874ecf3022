SELECT run_id, threshold,
       count(*) FILTER (label = 1 AND score > threshold) AS tp,
       count(*) FILTER (label = 0 AND score > threshold) AS fp,
       count(*) FILTER (label = 1 AND score <= threshold) AS fn,
       count(*) FILTER (label = 0 AND score <= threshold) AS tn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity
FROM (SELECT *, unnest([0.32, 0.35]::DOUBLE[]) AS threshold FROM usable_scores)
GROUP BY run_id, threshold
