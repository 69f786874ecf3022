SELECT image_id,
       coalesce(list(level ORDER BY place) FILTER (level BETWEEN 21 AND 249), []) AS kept,
       count(*) FILTER (level <= 20) AS too_dark, count(*) FILTER (level >= 250) AS too_bright
FROM grey_pixels
GROUP BY image_id
