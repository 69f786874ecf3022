WITH tissue AS (SELECT * FROM cohort_pixels WHERE cohort <> 'No Finding'),
ranges AS (
    SELECT cohort, min(level) - IF(min(level) = max(level), 0.5, 0) AS start,
           greatest(max(level)::BIGINT - min(level), 1) AS span
    FROM tissue
    WHERE level IS NOT NULL
    GROUP BY cohort
),
bins AS (
    SELECT edges.cohort, bin::INTEGER AS bin, start + span * bin / 256 AS lo,
           start + span * (bin + 1) / 256 AS hi, count(level) AS n
    FROM (SELECT *, unnest(range(256)) AS bin FROM ranges) edges
    LEFT JOIN tissue
           ON tissue.cohort = edges.cohort
          AND (level - start) * 256 >= span * bin
          AND ((level - start) * 256 < span * (bin + 1) OR bin = 255)
    GROUP BY edges.cohort, bin, start, span
)
SELECT * FROM bins
