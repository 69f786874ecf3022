WITH steps AS (
    SELECT patient_id, findings,
           lead(findings) OVER (PARTITION BY patient_id ORDER BY follow_up, image_id) AS following
    FROM full_adults
    WHERE patient_id IS NOT NULL AND follow_up IS NOT NULL
),
departures AS (
    SELECT *, count(*) OVER (PARTITION BY from_label) AS all_steps
    FROM (SELECT patient_id, unnest(findings) AS from_label, following
          FROM steps WHERE following IS NOT NULL)
)
SELECT from_label, to_label, count(*) AS n, count(DISTINCT patient_id) AS patients,
       count(*) / all_steps AS share
FROM (SELECT *, unnest(following) AS to_label FROM departures)
GROUP BY from_label, to_label, all_steps
