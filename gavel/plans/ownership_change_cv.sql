-- Coefficient of variation of spell starts per year, per artwork.
WITH s AS (
  SELECT artwork_id,
         CASE WHEN regexp_full_match(substr(ownership_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(ownership_start, 1, 10), '%Y-%m-%d') AS DATE) END AS st
  FROM ownership),
y AS (SELECT artwork_id, year(st) AS yr, count(*) AS n FROM s WHERE st IS NOT NULL GROUP BY 1, 2),
c AS (SELECT artwork_id, count(*) AS years_n,
             CASE WHEN count(*) >= 2 AND avg(n) <> 0 THEN stddev_samp(n) / abs(avg(n)) END AS cv_own
      FROM y GROUP BY 1)
SELECT a.artwork_id, CAST(coalesce(c.years_n, 0) AS BIGINT) AS years_n, c.cv_own
FROM (SELECT DISTINCT artwork_id FROM ownership) a LEFT JOIN c ON a.artwork_id = c.artwork_id
