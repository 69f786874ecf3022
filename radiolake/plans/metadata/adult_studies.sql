SELECT image_id, finding_labels, findings AS labels, follow_up, patient_id, age, gender,
       view_position
FROM full_adults
