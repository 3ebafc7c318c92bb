-- Strength of each artist's dealers.
WITH e AS (SELECT DISTINCT * FROM earnings WHERE dealer_id IS NOT NULL),
lv AS (SELECT dealer_id, ln(1 + CASE WHEN sum(earnings) FILTER (WHERE year = 2025) IS NULL
                                      OR sum(earnings) FILTER (WHERE year = 2025) < 0 THEN 0.0
                                 ELSE sum(earnings) FILTER (WHERE year = 2025) END) AS level FROM e GROUP BY 1),
y AS (SELECT dealer_id, year, sum(earnings) AS total FROM e
      WHERE year BETWEEN 2023 AND 2025 AND earnings IS NOT NULL GROUP BY 1, 2),
g AS (SELECT dealer_id, CASE WHEN count(*) >= 2 AND max(year) > min(year) AND arg_min(total, year) > 0
                             THEN pow(arg_max(total, year) / arg_min(total, year), 1.0 / (max(year) - min(year))) - 1
                        END AS cagr FROM y GROUP BY 1),
links AS (SELECT DISTINCT artist_id, unnest(dealer_ids) AS dealer_id FROM artists),
j AS (SELECT l.artist_id, lv.level, g.cagr FROM links l JOIN lv ON lv.dealer_id = l.dealer_id
      LEFT JOIN g ON g.dealer_id = l.dealer_id WHERE l.dealer_id IS NOT NULL),
per AS (SELECT artist_id, count(*) AS dealers_n, coalesce(quantile_cont(level, 0.5), 0.0) AS earnings_level,
               coalesce(quantile_cont(cagr, 0.5), 0.0) AS earnings_cagr FROM j GROUP BY 1),
q AS (SELECT quantile_cont(earnings_level, [0.01, 0.99]) ql, quantile_cont(earnings_cagr, [0.01, 0.99]) qc FROM per)
SELECT artist_id, dealers_n, earnings_level, earnings_cagr,
  0.6 * CASE WHEN ql[2] <= ql[1] THEN 0.0 ELSE (least(greatest(earnings_level, ql[1]), ql[2]) - ql[1]) / (ql[2] - ql[1]) END
  + 0.4 * CASE WHEN qc[2] <= qc[1] THEN 0.0 ELSE (least(greatest(earnings_cagr, qc[1]), qc[2]) - qc[1]) / (qc[2] - qc[1]) END
  AS dealer_strength
FROM per, q
