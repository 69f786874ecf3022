WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
),
placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
),
windows AS (SELECT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 13)),
candidates AS (
    SELECT id, place, run, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS width
    FROM runs
    WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + len(windows.run))) AS hit
          FROM candidates JOIN windows ON candidates.run[1:width] = windows.run)
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
