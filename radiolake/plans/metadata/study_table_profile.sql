SELECT source, count(image_id) AS row_count, count(DISTINCT image_id) AS images,
       count(DISTINCT patient_id) AS patients, min(age) AS min_age, max(age) AS max_age,
       count(DISTINCT image_id) FILTER (age IS NULL) AS unknown_ages
FROM (VALUES ('full'), ('sample')) sources(source) LEFT JOIN list_rows USING (source)
GROUP BY source
