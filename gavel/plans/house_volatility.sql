-- Price stability per house from its 12 latest quarterly median prices.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
lots AS (
  SELECT a.auction_house_id, b.final_price,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id),
hl AS (SELECT * FROM lots WHERE sale_date IS NOT NULL AND auction_house_id IN (SELECT auction_house_id FROM houses)),
q AS (SELECT auction_house_id, last_day(date_trunc('quarter', sale_date) + INTERVAL 2 MONTH) AS qe,
             quantile_cont(final_price, 0.5) AS med FROM hl GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY auction_house_id ORDER BY qe DESC) AS rn FROM q),
c AS (SELECT auction_house_id, count(med) AS quarters_used,
             CASE WHEN count(med) >= 2 AND avg(med) <> 0 THEN stddev_samp(med) / abs(avg(med)) END AS cv
      FROM r WHERE rn <= 12 GROUP BY 1),
f AS (SELECT *, coalesce(cv, (SELECT CASE WHEN max(cv) IS NULL OR max(cv) = 0 THEN 1.0 ELSE max(cv) END FROM c)) AS cvf
      FROM c),
bd AS (SELECT quantile_cont(cvf, [0.01, 0.99]) AS qb FROM f),
s AS (SELECT f.*, 100.0 * (1 - CASE WHEN qb[2] <= qb[1] THEN 0.0
                                    ELSE (least(greatest(cvf, qb[1]), qb[2]) - qb[1]) / (qb[2] - qb[1]) END) AS raw
      FROM f, bd)
SELECT auction_house_id, quarters_used, cv AS cv_last12, round_even(raw * 100, 0) / 100 AS volatility_score,
       CASE WHEN raw >= 66.6667 THEN 'Low Volatility' WHEN raw >= 33.3333 THEN 'Medium Volatility'
            ELSE 'High Volatility' END AS volatility_tier
FROM s
