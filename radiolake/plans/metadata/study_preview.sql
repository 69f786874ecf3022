SELECT source, image_id, finding_labels, follow_up, patient_id, age, gender, view_position
FROM list_images
QUALIFY row_number() OVER (PARTITION BY source ORDER BY image_id) <= 5
