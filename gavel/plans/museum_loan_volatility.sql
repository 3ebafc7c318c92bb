-- Stability of each museum's loan counts over its 12 latest observed quarters.
WITH l AS (SELECT DISTINCT * FROM loans),
d AS (
  SELECT loaner_id AS museum_id,
         CASE WHEN regexp_full_match(substr(loan_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(loan_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM l WHERE loaner_id IN (SELECT museum_id FROM museums)),
q AS (SELECT museum_id, last_day(date_trunc('quarter', day) + INTERVAL 2 MONTH) AS qe, count(*) AS n
      FROM d WHERE day IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY museum_id ORDER BY qe DESC) AS rn FROM q),
c AS (SELECT museum_id, CASE WHEN count(n) >= 2 AND avg(n) <> 0 THEN stddev_samp(n) / abs(avg(n)) END AS cv
      FROM r WHERE rn <= 12 GROUP BY 1),
f AS (SELECT *, coalesce(cv, (SELECT CASE WHEN max(cv) IS NULL OR max(cv) = 0 THEN 1.0 ELSE max(cv) END FROM c)) AS cvf
      FROM c),
bd AS (SELECT quantile_cont(cvf, [0.01, 0.99]) AS qb FROM f),
s AS (SELECT f.museum_id, f.cv, round_even(100.0 * (1 - CASE WHEN qb[2] <= qb[1] THEN 0.0
        ELSE (least(greatest(cvf, qb[1]), qb[2]) - qb[1]) / (qb[2] - qb[1]) END) * 100, 0) / 100 AS vs FROM f, bd)
SELECT m.museum_id, s.cv AS cv_loans_12q, s.vs AS volatility_score
FROM museums m LEFT JOIN s ON s.museum_id = m.museum_id
