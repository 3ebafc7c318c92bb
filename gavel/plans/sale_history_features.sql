-- What was known of each sale's artwork, artist and house on the day before it.
WITH s AS (
  SELECT b.bid_data_id, a.auction_id, a.artwork_id, w.artist_id, a.auction_house_id, b.final_price, ln(1 + b.final_price) AS y,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM (SELECT DISTINCT * FROM bid_data) b JOIN (SELECT DISTINCT * FROM auctions) a ON a.auction_id = b.auction_id
  JOIN artworks w ON w.artwork_id = a.artwork_id WHERE b.final_price > 0 AND w.artist_id IS NOT NULL),
d AS (SELECT * FROM s WHERE sale_date IS NOT NULL),
l AS (SELECT DISTINCT loan_id, artwork_id, CASE WHEN regexp_full_match(substr(loan_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                THEN CAST(try_strptime(substr(loan_date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM loans),
w AS (SELECT x.bid_data_id, count(*) AS n, max({'d': e.sale_date, 'a': e.auction_id, 'b': e.bid_data_id, 'p': e.final_price}) AS last
      FROM d x JOIN d e ON e.artwork_id = x.artwork_id AND e.sale_date < x.sale_date GROUP BY 1),
a AS (SELECT x.bid_data_id, count(*) AS n, avg(e.y) AS m, avg(e.y) FILTER (WHERE x.sale_date - e.sale_date <= 1095) AS r
      FROM d x JOIN d e ON e.artist_id = x.artist_id AND e.sale_date < x.sale_date GROUP BY 1),
h AS (SELECT x.bid_data_id, count(*) AS n, avg(e.y) AS m FROM d x JOIN d e ON e.auction_house_id = x.auction_house_id AND e.sale_date < x.sale_date GROUP BY 1),
k AS (SELECT x.bid_data_id, count(*) AS n FROM d x JOIN l ON l.artwork_id = x.artwork_id AND l.day < x.sale_date GROUP BY 1)
SELECT d.bid_data_id, d.sale_date, coalesce(w.n, 0) AS work_sales, w.last.p AS last_price, d.sale_date - w.last.d AS days_since_last,
       coalesce(a.n, 0) AS artist_sales, a.m AS artist_mean_log, a.r AS artist_mean_log_3y, coalesce(h.n, 0) AS house_sales, h.m AS house_mean_log,
       coalesce(k.n, 0) AS work_loans
FROM d LEFT JOIN w USING (bid_data_id) LEFT JOIN a USING (bid_data_id) LEFT JOIN h USING (bid_data_id) LEFT JOIN k USING (bid_data_id)
