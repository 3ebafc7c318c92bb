-- Basic museum prestige from age and visitors.
WITH m AS (
  SELECT museum_id,
         max(CASE WHEN age IS NULL OR age < 0 THEN 0 ELSE age END) AS age,
         max(CASE WHEN regexp_full_match(trim(annual_visitors), '-?[0-9]+')
                       AND CAST(trim(annual_visitors) AS BIGINT) >= 0
                  THEN CAST(trim(annual_visitors) AS BIGINT) ELSE 0 END) AS annual_visitors
  FROM museums GROUP BY 1),
v AS (SELECT *, log10(greatest(annual_visitors, 1)) AS vlog FROM m),
b AS (SELECT min(age) a0, max(age) a1, min(vlog) v0, max(vlog) v1 FROM v)
SELECT museum_id, CAST(age AS BIGINT) AS age, CAST(annual_visitors AS BIGINT) AS annual_visitors,
       CAST(trunc(vlog) AS BIGINT) AS visitors_log,
       CAST(round_even(100.0 * (0.3 * CASE WHEN a1 = a0 OR a1 IS NULL THEN 0.0 ELSE (age - a0) / (a1 - a0) END
                               + 0.7 * CASE WHEN v1 = v0 OR v1 IS NULL THEN 0.0 ELSE (vlog - v0) / (v1 - v0) END), 0)
            AS BIGINT) AS museum_score
FROM v, b
