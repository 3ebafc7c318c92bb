-- Holdout quality of a house-mean log price predictor.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
s AS (
  SELECT a.auction_house_id, b.final_price, ln(1 + b.final_price) AS y,
         year(CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END) AS yr
  FROM b JOIN a ON a.auction_id = b.auction_id JOIN artworks w ON w.artwork_id = a.artwork_id
  WHERE w.artist_id IS NOT NULL AND b.final_price > 0),
tr AS (SELECT * FROM s WHERE yr <= 2019), te AS (SELECT * FROM s WHERE yr > 2019),
hm AS (SELECT auction_house_id, avg(y) AS m FROM tr WHERE auction_house_id IS NOT NULL GROUP BY 1),
p AS (SELECT te.*, coalesce(hm.m, (SELECT avg(y) FROM tr)) AS pred FROM te LEFT JOIN hm
      ON hm.auction_house_id = te.auction_house_id)
SELECT (SELECT count(*) FROM tr) AS n_train, count(*) AS n_test, avg(abs(y - pred)) AS mae_log,
       1 - sum((y - pred) ^ 2) / sum((y - (SELECT avg(y) FROM te)) ^ 2) AS r2_log,
       avg(CASE WHEN abs(exp(pred) - 1 - final_price) / greatest(final_price, 1e-6) <= 0.2 THEN 1.0 ELSE 0.0 END)
         AS within_20
FROM p
