-- Compound growth of yearly earnings, 2023 to 2025.
WITH e AS (SELECT DISTINCT * FROM earnings WHERE dealer_id IS NOT NULL),
y AS (SELECT dealer_id, year, sum(earnings) AS total FROM e
      WHERE year BETWEEN 2023 AND 2025 AND earnings IS NOT NULL GROUP BY 1, 2),
g AS (SELECT dealer_id, count(*) AS years_n, arg_min(total, year) AS f, arg_max(total, year) AS l,
             max(year) - min(year) AS gap FROM y GROUP BY 1)
SELECT d.dealer_id, CAST(coalesce(g.years_n, 0) AS BIGINT) AS years_n,
       CASE WHEN g.years_n >= 2 AND g.gap > 0 AND g.f > 0 THEN pow(g.l / g.f, 1.0 / g.gap) - 1 END AS growth
FROM (SELECT DISTINCT dealer_id FROM e) d LEFT JOIN g ON d.dealer_id = g.dealer_id
