SELECT image_id, count(*) AS pixels, avg(level) AS mean, stddev_pop(level) AS std,
       min(level) AS min_level, max(level) AS max_level
FROM grey_pixels
GROUP BY image_id
