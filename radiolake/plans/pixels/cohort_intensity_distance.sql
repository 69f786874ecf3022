WITH counts AS (SELECT cohort, level, count(*) AS n FROM cohort_pixels GROUP BY cohort, level),
shares AS (
    SELECT cohort, level,
           coalesce(sum(n) OVER (PARTITION BY cohort ORDER BY level), 0)
           / sum(n) OVER (PARTITION BY cohort) AS reached
    FROM (SELECT cohort, unnest(range(21, 250)) AS level FROM (SELECT DISTINCT cohort FROM counts))
    LEFT JOIN counts USING (cohort, level)
)
SELECT a.cohort AS cohort_a, b.cohort AS cohort_b, max(abs(a.reached - b.reached)) AS max_gap,
       sum(abs(a.reached - b.reached)) AS mover_distance
FROM shares a JOIN shares b ON a.level = b.level AND a.cohort < b.cohort
GROUP BY a.cohort, b.cohort
