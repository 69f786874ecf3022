SELECT age_text, count(*) AS n, age,
       CASE WHEN age IS NOT NULL THEN
           nullif(TRY_CAST(regexp_replace(rtrim(age_text, 'Y'), '[MD]', '99') AS INTEGER), 0)
       END AS marked_age,
       is_adult <> coalesce(marked_age BETWEEN 18 AND 119, true) AS rules_disagree
FROM list_images
WHERE age_text IS NOT NULL
GROUP BY age_text, age, is_adult
