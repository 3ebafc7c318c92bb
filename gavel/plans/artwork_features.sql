-- Cleaned per-artwork features.
WITH s AS (
  SELECT artwork_id,
         CASE WHEN artwork_length < 0 THEN 0.0 ELSE artwork_length END AS l,
         CASE WHEN artwork_width < 0 THEN 0.0 ELSE artwork_width END AS w,
         CASE WHEN artwork_height < 0 THEN 0.0 ELSE artwork_height END AS h,
         insurance_value, year_created, medium, signed FROM artworks),
f AS (SELECT *, l * w AS area, l * w * h AS volume FROM s)
SELECT artwork_id, area, volume,
       CASE WHEN area IS NULL OR area < 0 THEN 0.0 ELSE ln(1 + area) END AS log_area,
       CASE WHEN volume IS NULL OR volume < 0 THEN 0.0 ELSE ln(1 + volume) END AS log_volume,
       CASE WHEN insurance_value IS NULL OR insurance_value < 0 THEN 0.0 ELSE ln(1 + insurance_value) END AS log_insurance,
       CAST(coalesce(greatest(2025 - year_created, 0), 0) AS BIGINT) AS age,
       regexp_replace(lower(regexp_replace(medium, '\s+', ' ', 'g')), '^ | $', '', 'g') AS medium_clean,
       CAST(CASE WHEN lower(regexp_replace(signed, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 'yes', 'y', 't')
            THEN 1 ELSE 0 END AS BIGINT) AS signed_flag
FROM f
