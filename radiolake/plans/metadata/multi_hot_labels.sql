WITH with_vocabulary AS (
    SELECT *, (SELECT list_sort(list_distinct(flatten(list(findings)))) FROM full_images) AS known
    FROM full_images
)
SELECT image_id, finding_labels,
       list_transform(known, lambda name: list_contains(findings, name)::INTEGER) AS flags
FROM with_vocabulary
