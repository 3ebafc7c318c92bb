-- Residuals of the house-mean predictor on test sales, worst first.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
s AS (
  SELECT b.bid_data_id, a.artwork_id, b.auction_id, a.auction_house_id, ln(1 + b.final_price) AS y,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id JOIN artworks w ON w.artwork_id = a.artwork_id
  WHERE w.artist_id IS NOT NULL AND b.final_price > 0),
tr AS (SELECT * FROM s WHERE year(sale_date) <= 2019), te AS (SELECT * FROM s WHERE year(sale_date) > 2019),
hm AS (SELECT auction_house_id, avg(y) AS m FROM tr WHERE auction_house_id IS NOT NULL GROUP BY 1),
p AS (SELECT te.*, coalesce(hm.m, (SELECT avg(y) FROM tr)) AS pred FROM te LEFT JOIN hm
      ON hm.auction_house_id = te.auction_house_id)
SELECT bid_data_id, artwork_id, auction_id, sale_date, y AS y_true_log, pred AS y_pred_log,
       exp(y) - 1 AS price_true, exp(pred) - 1 AS price_pred,
       abs((exp(pred) - 1) - (exp(y) - 1)) / greatest(exp(y) - 1, 1e-6) AS pct_error
FROM p ORDER BY pct_error DESC, bid_data_id
