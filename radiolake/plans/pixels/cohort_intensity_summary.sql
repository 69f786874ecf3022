WITH sizes AS (
    SELECT cohort, count(*) AS images
    FROM cohort_members JOIN sound_rasters USING (image_id)
    GROUP BY cohort
),
levels AS (
    SELECT cohort, count(*) AS pixels, first(level ORDER BY n DESC, level) AS mode_level,
           avg(level) AS mean, stddev_pop(level) AS std,
           min(level) FILTER (reached >= 0.25) AS p25,
           min(level) FILTER (reached >= 0.5) AS p50,
           min(level) FILTER (reached >= 0.75) AS p75
    FROM (SELECT *, count(*) OVER (PARTITION BY cohort, level) AS n,
                 cume_dist() OVER (PARTITION BY cohort ORDER BY level) AS reached
          FROM cohort_pixels)
    GROUP BY cohort
)
SELECT cohort, images, coalesce(pixels, 0) AS pixels, mode_level, mean, std, p25, p50, p75
FROM sizes LEFT JOIN levels USING (cohort)
