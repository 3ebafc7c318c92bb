-- Museum market score and confidence.
WITH l AS (
  SELECT DISTINCT * FROM loans),
d AS (
  SELECT loaner_id AS museum_id, loan_length,
         CASE WHEN regexp_full_match(substr(loan_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(loan_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM l WHERE loaner_id IN (SELECT museum_id FROM museums)),
g AS (SELECT museum_id, count(*) AS n, count(*) FILTER (WHERE day >= DATE '2022-01-01') AS recent,
             avg(loan_length) AS len, max(day) AS last FROM d WHERE day IS NOT NULL GROUP BY 1),
m AS (
  SELECT mu.museum_id, mu.age,
         CASE WHEN regexp_full_match(trim(mu.annual_visitors), '-?[0-9]+')
              AND CAST(trim(mu.annual_visitors) AS BIGINT) >= 0
              THEN ln(1 + CAST(trim(mu.annual_visitors) AS BIGINT)) END AS vis_log1p,
         CAST(coalesce(g.recent, 0) AS BIGINT) AS loans_3y, coalesce(g.len, 0.0) AS avg_loan_length,
         coalesce(g.n, 0) AS n, g.last
  FROM museums mu LEFT JOIN g ON g.museum_id = mu.museum_id),
bd AS (SELECT quantile_cont(vis_log1p, [0.01, 0.99]) AS qv, quantile_cont(age, [0.01, 0.99]) AS qa,
              quantile_cont(loans_3y, [0.01, 0.99]) AS ql, quantile_cont(avg_loan_length, [0.01, 0.99]) AS qn
       FROM m),
s AS (
  SELECT m.*,
    coalesce(CASE WHEN qv[2] <= qv[1] THEN 0.0 ELSE (least(greatest(vis_log1p, qv[1]), qv[2]) - qv[1]) / (qv[2] - qv[1]) END, 0.0) AS wv,
    coalesce(CASE WHEN qa[2] <= qa[1] THEN 0.0 ELSE (least(greatest(age, qa[1]), qa[2]) - qa[1]) / (qa[2] - qa[1]) END, 0.0) AS wa,
    CASE WHEN ql[2] <= ql[1] THEN 0.0 ELSE (least(greatest(loans_3y, ql[1]), ql[2]) - ql[1]) / (ql[2] - ql[1]) END AS wl,
    CASE WHEN qn[2] <= qn[1] THEN 0.0 ELSE (least(greatest(avg_loan_length, qn[1]), qn[2]) - qn[1]) / (qn[2] - qn[1]) END AS wn
  FROM m, bd)
SELECT museum_id, vis_log1p, age, loans_3y, avg_loan_length,
       round_even(100.0 * (0.4 * wv + 0.2 * wa + 0.3 * wl + 0.1 * wn) * 100, 0) / 100 AS museum_score,
       round_even(CASE WHEN n > 0 THEN 0.5 * least(n / 20.0, 1.0)
                       + 0.5 * exp(-greatest(date_diff('day', last, DATE '2025-12-31') / 365.25, 0) / 3)
                       ELSE 0.0 END * 1000, 0) / 1000 AS confidence
FROM s
