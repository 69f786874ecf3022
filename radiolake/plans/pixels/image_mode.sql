WITH modes AS (
    SELECT image_id, level, count(*) AS n, sum(count(*)) OVER (PARTITION BY image_id) AS kept
    FROM grey_pixels
    WHERE level BETWEEN 21 AND 249
    GROUP BY image_id, level
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY count(*) DESC, level) = 1
)
SELECT image_id, level AS mode_level, coalesce(n, 0) AS mode_pixels,
       coalesce(kept, 0)::BIGINT AS kept_pixels
FROM sound_rasters LEFT JOIN modes USING (image_id)
