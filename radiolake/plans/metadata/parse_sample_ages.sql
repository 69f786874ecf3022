SELECT image_id, age_text, age, is_adult AS kept FROM list_images WHERE source = 'sample'
