-- Median-imputed, standardised artwork signals.
WITH m AS (SELECT quantile_cont(press_index, 0.5) AS m1, quantile_cont(institution_score, 0.5) AS m2,
                  quantile_cont(gallery_tier_max, 0.5) AS m3, quantile_cont(exhibition_count, 0.5) AS m4 FROM artworks),
f AS (SELECT artwork_id, coalesce(press_index, m1) AS x1, coalesce(institution_score, m2) AS x2,
             coalesce(gallery_tier_max, m3) AS x3, coalesce(exhibition_count, m4) AS x4 FROM artworks, m),
s AS (SELECT avg(x1) a1, avg(x2) a2, avg(x3) a3, avg(x4) a4,
             CASE WHEN stddev_pop(x1) > 0 THEN stddev_pop(x1) ELSE 1 END s1,
             CASE WHEN stddev_pop(x2) > 0 THEN stddev_pop(x2) ELSE 1 END s2,
             CASE WHEN stddev_pop(x3) > 0 THEN stddev_pop(x3) ELSE 1 END s3,
             CASE WHEN stddev_pop(x4) > 0 THEN stddev_pop(x4) ELSE 1 END s4 FROM f)
SELECT artwork_id, (x1 - a1) / s1 AS num_press_index, (x2 - a2) / s2 AS num_institution_score,
       (x3 - a3) / s3 AS num_gallery_tier_max, (x4 - a4) / s4 AS num_exhibition_count
FROM f, s
