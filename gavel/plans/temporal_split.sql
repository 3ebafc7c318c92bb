-- Priced sales split by year.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
s AS (
  SELECT b.bid_data_id,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id JOIN artworks w ON w.artwork_id = a.artwork_id
  WHERE w.artist_id IS NOT NULL AND b.final_price > 0)
SELECT bid_data_id, CAST(year(sale_date) AS BIGINT) AS sale_year,
       CASE WHEN year(sale_date) <= 2019 THEN 'train' ELSE 'test' END AS stage
FROM s WHERE sale_date IS NOT NULL
