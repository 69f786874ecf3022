SELECT (SELECT count(*) FROM studies) AS metadata_rows,
       count(source) AS images,
       count(path) AS scans_found,
       count(path) FILTER (source IS NOT NULL) AS matched,
       count(*) FILTER (path IS NULL) AS without_scan,
       count(*) FILTER (source IS NULL) AS without_study,
       (SELECT count(*) FROM png_files) - (SELECT count(*) FROM scans) AS ignored_files
FROM full_images FULL JOIN image_files USING (image_id)
