SELECT patient_id, count(*) AS images, list_unique(flatten(list(named)))::INTEGER AS diseases,
       max(len(named))::INTEGER AS most_in_one_image, sum(has_pneumonia)::BIGINT AS pneumonia_images
FROM (SELECT *, list_filter(findings, lambda name: name <> 'No Finding') AS named FROM full_images)
WHERE patient_id IS NOT NULL
GROUP BY patient_id
