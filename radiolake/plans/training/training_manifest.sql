SELECT image_id, path, patient_id, follow_up, IF(age > 100, NULL, age) AS age, gender,
       view_position, list_sort(findings) AS labels,
       IF(has_pneumonia = 1, 'Positive', 'Negative') AS pneumonia_class
FROM full_images LEFT JOIN image_files USING (image_id)
