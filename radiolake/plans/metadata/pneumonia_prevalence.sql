SELECT attribute, value, count(*) AS images, sum(has_pneumonia)::BIGINT AS cases,
       avg(has_pneumonia) AS prevalence
FROM (SELECT has_pneumonia, unnest(['all', 'age_band', 'gender', 'view']) AS attribute,
             unnest(['all', (age // 10 * 10)::VARCHAR, gender, view_position]) AS value
      FROM full_adults)
WHERE value IS NOT NULL
GROUP BY attribute, value
