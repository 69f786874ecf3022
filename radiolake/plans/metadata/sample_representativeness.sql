WITH entries AS (
    SELECT source, unnest(['age_band', 'gender', 'view']) AS attribute,
           unnest([(age // 10 * 10)::VARCHAR, gender, view_position]) AS value
    FROM list_images WHERE is_adult
    UNION ALL
    SELECT source, 'label', unnest(findings) FROM list_images WHERE is_adult
),
shares AS (
    SELECT *, full_n / (SELECT nullif(count(*), 0) FROM full_adults) AS full_share,
           sample_n / (SELECT nullif(count(*), 0) FROM sample_adults) AS sample_share
    FROM (SELECT attribute, value, count(*) FILTER (source = 'full') AS full_n,
                 count(*) FILTER (source = 'sample') AS sample_n
          FROM entries WHERE value IS NOT NULL GROUP BY attribute, value)
)
SELECT *, sample_share / nullif(full_share, 0) AS ratio FROM shares
