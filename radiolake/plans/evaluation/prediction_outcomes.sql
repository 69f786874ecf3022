SELECT run_id, image_id, label, score, scored_at, (score > 0.35)::INTEGER AS predicted,
       CASE WHEN label = 1 THEN IF(score > 0.35, 'true_positive', 'false_negative')
            ELSE IF(score > 0.35, 'false_positive', 'true_negative') END AS outcome
FROM usable_scores
