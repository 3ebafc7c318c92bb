-- Earliest dated, priced lot of each artwork.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
lots AS (
  SELECT a.artwork_id, b.auction_id, b.bid_data_id, b.final_price,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id),
c AS (SELECT *, row_number() OVER (PARTITION BY artwork_id ORDER BY sale_date, auction_id, bid_data_id) AS rn
      FROM lots WHERE artwork_id IS NOT NULL AND sale_date IS NOT NULL AND final_price > 0)
SELECT artwork_id, auction_id, bid_data_id, sale_date, final_price, ln(1 + final_price) AS y_true
FROM c WHERE rn = 1
