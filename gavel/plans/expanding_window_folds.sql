-- Time-ordered validation folds over dated priced sales.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
s AS (
  SELECT b.bid_data_id, b.auction_id,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id JOIN artworks w ON w.artwork_id = a.artwork_id
  WHERE w.artist_id IS NOT NULL AND b.final_price > 0),
r AS (SELECT bid_data_id, CAST(row_number() OVER (ORDER BY sale_date, auction_id, bid_data_id) - 1 AS BIGINT) AS position
      FROM s WHERE sale_date IS NOT NULL),
n AS (SELECT count(*) AS n, count(*) // 6 AS b FROM r)
SELECT bid_data_id, position,
       CAST(CASE WHEN b > 0 AND position >= n - 5 * b THEN (position - (n - 5 * b)) // b + 1 END AS BIGINT)
         AS validation_fold
FROM r, n
