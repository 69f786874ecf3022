SELECT cohort, image_id, path
FROM cohort_members JOIN image_files USING (image_id)
WHERE cohort <> 'No Finding'
