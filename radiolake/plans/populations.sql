WITH
-- The relations that the queries' SQL definitions share; each definition is read after these.
list_rows AS (
    SELECT 'full' AS source, image_id, finding_labels, follow_up, patient_id, age,
           NULL AS age_text, gender, view_position
    FROM studies
    UNION ALL
    SELECT 'sample', image_id, finding_labels, follow_up, patient_id,
           CASE WHEN regexp_full_match(age_text, '[0-9]{1,3}[YMD]?') THEN
               TRY_CAST(rtrim(age_text, 'YMD') AS INTEGER)
               // CASE right(age_text, 1) WHEN 'M' THEN 12 WHEN 'D' THEN 365 ELSE 1 END
           END,
           age_text, gender, view_position
    FROM sample_studies
),
list_images AS (
    SELECT * EXCLUDE (tokens),
           list_filter(tokens, lambda token, place:
               token <> '' AND list_position(tokens, token) = place) AS findings,
           list_contains(tokens, 'Pneumonia')::INTEGER AS has_pneumonia,
           coalesce(age BETWEEN 18 AND 119, true) AS is_adult
    FROM (SELECT DISTINCT *, string_split(coalesce(finding_labels, ''), '|') AS tokens
          FROM list_rows)
),
full_images AS (SELECT * FROM list_images WHERE source = 'full'),
full_adults AS (SELECT * FROM full_images WHERE is_adult),
sample_adults AS (SELECT * FROM list_images WHERE source = 'sample' AND is_adult),
cohort_members AS (
    SELECT cohort, image_id
    FROM (SELECT *, unnest(findings) AS cohort FROM sample_adults)
    WHERE cohort IN ('Pneumonia', 'No Finding')
       OR has_pneumonia = 0
          AND cohort IN ('Atelectasis', 'Consolidation', 'Edema', 'Effusion', 'Infiltration')
),
scans AS (
    SELECT segments[3] AS image_id, path, length
    FROM (SELECT path, length, string_split(path, '/') AS segments FROM png_files)
    WHERE len(segments) = 3 AND starts_with(path, 'images') AND ends_with(path, '.png')
),
image_files AS (SELECT image_id, min(path) AS path FROM scans GROUP BY image_id),
sound_rasters AS (
    SELECT *, channels * IF(dtype = 'uint8', 1, 2) AS pixel_bytes
    FROM rasters
    WHERE height >= 1 AND width >= 1 AND channels IN (1, 3, 4)
      AND dtype IN ('uint8', 'uint16', 'int16')
      AND octet_length(data) = height::HUGEINT * width * channels * IF(dtype = 'uint8', 1, 2)
),
grey_pixels AS (
    SELECT image_id, place,
           IF(dtype = 'int16' AND stored >= 32768, stored - 65536, stored) AS level
    FROM (SELECT image_id, dtype, place,
                 ('0x' || IF(dtype = 'uint8', '', digits[3:4]) || digits[1:2])::INTEGER AS stored
          FROM (SELECT image_id, dtype, unnest(pixels) AS digits,
                       generate_subscripts(pixels, 1) AS place
                FROM (SELECT image_id, dtype,
                             regexp_extract_all(hex(data), repeat('..', pixel_bytes)) AS pixels
                      FROM sound_rasters)))
),
cohort_pixels AS (
    SELECT cohort, level
    FROM cohort_members JOIN grey_pixels USING (image_id)
    WHERE level BETWEEN 21 AND 249
),
usable_scores AS (
    SELECT * FROM predictions WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1
),
run_curves AS (
    SELECT run_id, score AS threshold, sum(label) AS pos, sum(1 - label) AS neg,
           (sum(sum(label)) OVER falling)::BIGINT AS tp,
           (sum(sum(1 - label)) OVER falling)::BIGINT AS fp,
           (sum(sum(label)) OVER whole)::BIGINT AS positives,
           (sum(sum(1 - label)) OVER whole)::BIGINT AS negatives
    FROM usable_scores
    GROUP BY run_id, score
    WINDOW whole AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY score DESC)
),
current_epochs AS (
    SELECT * FROM epoch_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1
),
marked_epochs AS (
    SELECT run_id, epoch, val_loss,
           coalesce(isfinite(val_loss) AND val_loss < coalesce(
               min(val_loss) FILTER (isfinite(val_loss)) OVER earlier, 'infinity'
           ), false) AS improves
    FROM current_epochs
    WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
run_stops AS (
    SELECT run_id, min(epoch) FILTER (idle = 7) AS stop_epoch
    FROM (SELECT *, count(*) FILTER (NOT improves)
                        OVER (PARTITION BY run_id ORDER BY epoch ROWS 6 PRECEDING) AS idle
          FROM marked_epochs)
    GROUP BY run_id
)
