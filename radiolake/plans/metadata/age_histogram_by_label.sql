WITH ages AS (SELECT unnest(findings) AS label, age FROM full_adults),
ranges AS (
    SELECT label, min(age) - IF(min(age) = max(age), 0.5, 0) AS start,
           greatest(max(age)::BIGINT - min(age), 1) AS span
    FROM ages
    WHERE age IS NOT NULL
    GROUP BY label
),
bins AS (
    SELECT edges.label, bin::INTEGER AS bin, start + span * bin / 10 AS lo,
           start + span * (bin + 1) / 10 AS hi, count(age) AS n
    FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) edges
    LEFT JOIN ages
           ON ages.label = edges.label
          AND (age - start) * 10 >= span * bin
          AND ((age - start) * 10 < span * (bin + 1) OR bin = 9)
    GROUP BY edges.label, bin, start, span
)
SELECT * FROM bins
