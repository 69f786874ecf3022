SELECT image_id, finding_labels, follow_up, patient_id, age, gender, view_position
FROM full_images
WHERE image_id IN (SELECT image_id FROM sample_studies)
