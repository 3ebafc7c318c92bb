-- Price stability per recently active artist over its 12 latest quarterly medians.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
lots AS (
  SELECT coalesce(a.artist_id, w.artist_id) AS artist_id, b.final_price,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id LEFT JOIN artworks w ON w.artwork_id = a.artwork_id),
d AS (SELECT * FROM lots WHERE sale_date IS NOT NULL AND artist_id IS NOT NULL),
q AS (SELECT artist_id, last_day(date_trunc('quarter', sale_date) + INTERVAL 2 MONTH) AS qe,
             quantile_cont(CASE WHEN final_price > 0 THEN final_price END, 0.5) AS med FROM d GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY qe DESC) AS rn FROM q),
c AS (SELECT artist_id, CASE WHEN count(med) >= 2 AND avg(med) <> 0 THEN stddev_samp(med) / abs(avg(med)) END AS cv
      FROM r WHERE rn <= 12 GROUP BY 1),
rows AS (SELECT DISTINCT d.artist_id, c.cv FROM d LEFT JOIN c ON c.artist_id = d.artist_id
         WHERE d.sale_date >= DATE '2022-01-01'),
f AS (SELECT *, coalesce(cv, (SELECT CASE WHEN max(cv) IS NULL OR max(cv) = 0 THEN 1.0 ELSE max(cv) END FROM rows))
                AS cvf FROM rows),
bd AS (SELECT quantile_cont(cvf, [0.01, 0.99]) AS qb FROM f)
SELECT artist_id, cv AS cv_quarterly,
       round_even(100.0 * (1 - CASE WHEN qb[2] <= qb[1] THEN 0.0
            ELSE (least(greatest(cvf, qb[1]), qb[2]) - qb[1]) / (qb[2] - qb[1]) END) * 100, 0) / 100 AS volatility_score
FROM f, bd
