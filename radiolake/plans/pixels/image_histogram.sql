WITH ranges AS (
    SELECT image_id, min(level)::DOUBLE - IF(min(level) = max(level), 0.5, 0) AS start,
           greatest(max(level) - min(level), 1) / 256 AS bin_width
    FROM grey_pixels
    GROUP BY image_id
),
filled AS (
    SELECT image_id, least(floor((level - start) / bin_width), 255)::BIGINT AS bin, count(*) AS n
    FROM grey_pixels JOIN ranges USING (image_id)
    GROUP BY ALL
)
SELECT image_id, bin::INTEGER AS bin, start + bin_width * bin AS lo,
       start + bin_width * (bin + 1) AS hi, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(256)) AS bin FROM ranges) LEFT JOIN filled USING (image_id, bin)
