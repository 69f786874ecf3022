WITH entries AS (
    SELECT unnest(findings) AS label, 'gender' AS attribute, gender AS value FROM full_adults
    UNION ALL
    SELECT unnest(findings), 'view', view_position FROM full_adults
)
SELECT label, attribute, value, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY label, attribute) AS share
FROM entries
WHERE value IS NOT NULL
GROUP BY label, attribute, value
