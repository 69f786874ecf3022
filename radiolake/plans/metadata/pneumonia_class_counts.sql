SELECT IF(has_pneumonia = 1, 'Positive', 'Negative') AS pneumonia_class,
       (row_number() OVER (ORDER BY has_pneumonia) - 1)::INTEGER AS class_index,
       count(*) AS images, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT patient_id) AS patients
FROM full_images
GROUP BY has_pneumonia
