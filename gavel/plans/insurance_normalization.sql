-- Plain and winsorised min-max scaling of insurance values.
WITH bd AS (SELECT min(insurance_value) AS lo, max(insurance_value) AS hi,
                   quantile_cont(insurance_value, [0.01, 0.99]) AS q FROM artworks)
SELECT artwork_id,
       CASE WHEN hi IS NULL OR hi = lo THEN 0.0 ELSE (insurance_value - lo) / (hi - lo) END AS mm,
       CASE WHEN q IS NULL OR q[2] <= q[1] THEN 0.0 WHEN insurance_value IS NULL THEN NULL
            ELSE (least(greatest(insurance_value, q[1]), q[2]) - q[1]) / (q[2] - q[1]) END AS wn
FROM artworks, bd
