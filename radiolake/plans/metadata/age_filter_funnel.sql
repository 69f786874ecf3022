WITH steps AS (
    SELECT source, unnest([0, 1, 2, 3]) AS step,
           unnest([count(image_id),
                   count(DISTINCT image_id),
                   count(DISTINCT image_id) FILTER (age IS NULL OR age < 120),
                   count(DISTINCT image_id) FILTER (age IS NULL OR age BETWEEN 18 AND 119)
                  ]) AS remaining
    FROM (VALUES ('full'), ('sample')) sources(source) LEFT JOIN list_rows USING (source)
    GROUP BY source
)
SELECT *,
       coalesce(lag(remaining) OVER (PARTITION BY source ORDER BY step) - remaining, 0) AS removed
FROM steps
