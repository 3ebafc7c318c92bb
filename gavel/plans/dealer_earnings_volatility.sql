-- Stability per dealer from the CV of its earnings since 2021.
WITH e AS (SELECT DISTINCT * FROM earnings WHERE dealer_id IS NOT NULL),
c AS (SELECT dealer_id,
             CASE WHEN count(earnings) FILTER (WHERE year >= 2021) >= 2
                   AND avg(earnings) FILTER (WHERE year >= 2021) <> 0
                  THEN stddev_samp(earnings) FILTER (WHERE year >= 2021)
                       / abs(avg(earnings) FILTER (WHERE year >= 2021)) END AS cv_5y
      FROM e GROUP BY 1),
bd AS (SELECT quantile_cont(cv_5y, [0.01, 0.99]) AS qb FROM c)
SELECT dealer_id, cv_5y,
       CASE WHEN cv_5y IS NULL THEN 0.0 ELSE round_even(100.0 * (1 - CASE WHEN qb[2] <= qb[1] THEN 0.0
            ELSE (least(greatest(cv_5y, qb[1]), qb[2]) - qb[1]) / (qb[2] - qb[1]) END) * 100, 0) / 100 END
       AS volatility_score
FROM c, bd
