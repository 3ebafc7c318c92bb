-- Score of each dealer with earnings.
WITH e AS (SELECT DISTINCT * FROM earnings WHERE dealer_id IS NOT NULL),
per AS (SELECT dealer_id, count(*) AS rows_n, count(*) FILTER (WHERE year >= 2023) AS recent_n,
               coalesce(sum(earnings) FILTER (WHERE year = 2025), 0.0) AS latest FROM e GROUP BY 1),
y AS (SELECT dealer_id, year, sum(earnings) AS total FROM e
      WHERE year BETWEEN 2023 AND 2025 AND earnings IS NOT NULL GROUP BY 1, 2),
g AS (SELECT dealer_id, CASE WHEN count(*) >= 2 AND max(year) > min(year) AND arg_min(total, year) > 0
                             THEN pow(arg_max(total, year) / arg_min(total, year), 1.0 / (max(year) - min(year))) - 1
                        END AS growth FROM y GROUP BY 1),
r AS (
  SELECT d.dealer_id, d.gallery_id, ga.name AS gallery_name, ga.location,
         CAST(coalesce(d.number_of_artists, 0) * per.rows_n AS BIGINT) AS roster_size,
         CAST(coalesce(d.shows, 0) * per.recent_n AS BIGINT) AS shows_n,
         per.latest AS latest_year_earning, coalesce(g.growth, 0.0) AS earnings_growth,
         CAST(coalesce(ga.location IN ('Marenport, Averland', 'Tessaly, Orrin', 'Valdoro, Pell', 'Haldane, Kelm',
                                       'São Aurel, Dastria'), false) AS BIGINT) AS is_top_city
  FROM dealers d JOIN per ON per.dealer_id = d.dealer_id LEFT JOIN g ON g.dealer_id = d.dealer_id
  LEFT JOIN galleries ga ON ga.gallery_id = d.gallery_id),
q AS (SELECT quantile_cont(latest_year_earning, [0.01, 0.99]) ql, quantile_cont(earnings_growth, [0.01, 0.99]) qg,
             quantile_cont(roster_size, [0.01, 0.99]) qr, quantile_cont(shows_n, [0.01, 0.99]) qs FROM r)
SELECT r.*, round_even(100.0 * (
    0.35 * CASE WHEN ql[2] <= ql[1] THEN 0.0 ELSE (least(greatest(latest_year_earning, ql[1]), ql[2]) - ql[1]) / (ql[2] - ql[1]) END
  + 0.25 * CASE WHEN qg[2] <= qg[1] THEN 0.0 ELSE (least(greatest(earnings_growth, qg[1]), qg[2]) - qg[1]) / (qg[2] - qg[1]) END
  + 0.15 * is_top_city
  + 0.10 * CASE WHEN qr[2] <= qr[1] THEN 0.0 ELSE (least(greatest(roster_size, qr[1]), qr[2]) - qr[1]) / (qr[2] - qr[1]) END
  + 0.15 * CASE WHEN qs[2] <= qs[1] THEN 0.0 ELSE (least(greatest(shows_n, qs[1]), qs[2]) - qs[1]) / (qs[2] - qs[1]) END
  ) * 100, 0) / 100 AS gallery_score
FROM r, q
