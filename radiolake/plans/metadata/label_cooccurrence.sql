WITH diseases AS (
    SELECT image_id, label, count(*) OVER (PARTITION BY label) AS images
    FROM (SELECT image_id, unnest(findings) AS label FROM full_adults)
    WHERE label <> 'No Finding'
)
SELECT one.label, two.label AS other, count(*) AS n, count(*) / one.images AS share,
       count(*) / one.images / (two.images / (SELECT count(*) FROM full_adults)) AS lift
FROM diseases one JOIN diseases two ON one.image_id = two.image_id AND one.label <> two.label
GROUP BY one.label, two.label, one.images, two.images
