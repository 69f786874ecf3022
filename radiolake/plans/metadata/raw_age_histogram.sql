WITH ranges AS (
    SELECT source, min(age) - IF(min(age) = max(age), 0.5, 0) AS start,
           greatest(max(age)::BIGINT - min(age), 1) AS span
    FROM list_images
    WHERE age IS NOT NULL
    GROUP BY source
),
bins AS (
    SELECT edges.source, bin::INTEGER AS bin, start + span * bin / 10 AS lo,
           start + span * (bin + 1) / 10 AS hi, count(age) AS n
    FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) edges
    LEFT JOIN list_images
           ON list_images.source = edges.source
          AND (age - start) * 10 >= span * bin
          AND ((age - start) * 10 < span * (bin + 1) OR bin = 9)
    GROUP BY edges.source, bin, start, span
)
SELECT * FROM bins
