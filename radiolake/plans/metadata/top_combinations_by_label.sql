SELECT label,
       (row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, finding_labels))::INTEGER
           AS place,
       finding_labels, count(*) AS n
FROM (SELECT unnest(findings) AS label, finding_labels FROM full_adults)
GROUP BY label, finding_labels
QUALIFY place <= 30
