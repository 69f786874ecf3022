SELECT source, label,
       (row_number() OVER (PARTITION BY source ORDER BY label) - 1)::INTEGER AS label_index,
       (count(*) OVER (PARTITION BY source))::INTEGER AS vocabulary_size
FROM (SELECT DISTINCT source, unnest(findings) AS label FROM list_images)
