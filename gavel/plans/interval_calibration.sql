-- Half-width of an 80% log-price interval from test residuals of the house-mean predictor.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
s AS (
  SELECT a.auction_house_id, ln(1 + b.final_price) AS y,
         year(CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END) AS yr
  FROM b JOIN a ON a.auction_id = b.auction_id JOIN artworks w ON w.artwork_id = a.artwork_id
  WHERE w.artist_id IS NOT NULL AND b.final_price > 0),
tr AS (SELECT * FROM s WHERE yr <= 2019), te AS (SELECT * FROM s WHERE yr > 2019),
hm AS (SELECT auction_house_id, avg(y) AS m FROM tr WHERE auction_house_id IS NOT NULL GROUP BY 1),
r AS (SELECT abs(y - coalesce(hm.m, (SELECT avg(y) FROM tr))) AS r FROM te LEFT JOIN hm
      ON hm.auction_house_id = te.auction_house_id)
SELECT count(*) AS n_test, quantile_cont(r, 0.8) AS q, avg(r) AS mean_abs, exp(quantile_cont(r, 0.8)) AS factor
FROM r
