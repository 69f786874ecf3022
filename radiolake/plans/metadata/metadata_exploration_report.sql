WITH kept AS (SELECT * FROM list_images WHERE is_adult),
ranges AS (
    SELECT source, min(age) - IF(min(age) = max(age), 0.5, 0) AS start,
           greatest(max(age)::BIGINT - min(age), 1) AS span
    FROM kept
    WHERE age IS NOT NULL
    GROUP BY source
),
bins AS (
    SELECT edges.source, bin::INTEGER AS bin, start + span * bin / 10 AS lo,
           start + span * (bin + 1) / 10 AS hi, count(age) AS n
    FROM (SELECT *, unnest(range(10)) AS bin FROM ranges) edges
    LEFT JOIN kept
           ON kept.source = edges.source
          AND (age - start) * 10 >= span * bin
          AND ((age - start) * 10 < span * (bin + 1) OR bin = 9)
    GROUP BY edges.source, bin, start, span
)
SELECT source, 'age' AS section, bin::VARCHAR AS item, n, lo, hi FROM bins
UNION ALL
SELECT source, 'total', 'images', count(image_id), NULL, NULL
FROM (VALUES ('full'), ('sample')) sources(source) LEFT JOIN kept USING (source)
GROUP BY source
UNION ALL
SELECT source, 'gender', gender, count(*), NULL, NULL
FROM kept WHERE gender IS NOT NULL GROUP BY source, gender
UNION ALL
SELECT source, 'view', view_position, count(*), NULL, NULL
FROM kept WHERE view_position IS NOT NULL GROUP BY source, view_position
UNION ALL
SELECT source, 'label', label, count(image_id), NULL, NULL
FROM (SELECT label, unnest(['full', 'sample']) AS source
      FROM (SELECT DISTINCT unnest(findings) AS label FROM full_images))
LEFT JOIN (SELECT source, image_id, unnest(findings) AS label FROM kept) USING (source, label)
GROUP BY source, label
UNION ALL
SELECT source, 'combination', finding_labels, count(*), NULL, NULL
FROM kept WHERE has_pneumonia = 1 GROUP BY source, finding_labels
QUALIFY row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, finding_labels) <= 30
