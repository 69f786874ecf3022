SELECT image_id, path, length, count(*) OVER (PARTITION BY image_id) AS copies
FROM scans
QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY path) = 1
