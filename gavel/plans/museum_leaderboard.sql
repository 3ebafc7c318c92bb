-- Top 10 museums by market score.
WITH l AS (SELECT DISTINCT * FROM loans),
d AS (
  SELECT loaner_id AS museum_id, loan_length,
         CASE WHEN regexp_full_match(substr(loan_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(loan_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM l WHERE loaner_id IN (SELECT museum_id FROM museums)),
g AS (SELECT museum_id, count(*) FILTER (WHERE day >= DATE '2022-01-01') AS recent, avg(loan_length) AS len
      FROM d WHERE day IS NOT NULL GROUP BY 1),
m AS (
  SELECT mu.museum_id, mu.name, mu.location, mu.age,
         CASE WHEN regexp_full_match(trim(mu.annual_visitors), '-?[0-9]+')
              AND CAST(trim(mu.annual_visitors) AS BIGINT) >= 0
              THEN ln(1 + CAST(trim(mu.annual_visitors) AS BIGINT)) END AS v,
         coalesce(g.recent, 0) AS r, coalesce(g.len, 0.0) AS n
  FROM museums mu LEFT JOIN g ON g.museum_id = mu.museum_id),
bd AS (SELECT quantile_cont(v, [0.01, 0.99]) AS qv, quantile_cont(age, [0.01, 0.99]) AS qa,
              quantile_cont(r, [0.01, 0.99]) AS ql, quantile_cont(n, [0.01, 0.99]) AS qn FROM m),
s AS (
  SELECT museum_id, name, location, round_even(100.0 * (
    0.4 * coalesce(CASE WHEN qv[2] <= qv[1] THEN 0.0 ELSE (least(greatest(v, qv[1]), qv[2]) - qv[1]) / (qv[2] - qv[1]) END, 0.0)
  + 0.2 * coalesce(CASE WHEN qa[2] <= qa[1] THEN 0.0 ELSE (least(greatest(age, qa[1]), qa[2]) - qa[1]) / (qa[2] - qa[1]) END, 0.0)
  + 0.3 * CASE WHEN ql[2] <= ql[1] THEN 0.0 ELSE (least(greatest(r, ql[1]), ql[2]) - ql[1]) / (ql[2] - ql[1]) END
  + 0.1 * CASE WHEN qn[2] <= qn[1] THEN 0.0 ELSE (least(greatest(n, qn[1]), qn[2]) - qn[1]) / (qn[2] - qn[1]) END
  ) * 100, 0) / 100 AS museum_score FROM m, bd)
SELECT CAST(row_number() OVER (ORDER BY museum_score DESC NULLS LAST, museum_id) AS BIGINT) AS rank,
       museum_id, name, location, museum_score
FROM s ORDER BY rank LIMIT 10
