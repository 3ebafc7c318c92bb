-- Recent lots, mean bids and median premium per listed artist.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
lots AS (
  SELECT coalesce(a.artist_id, w.artist_id) AS artist_id, b.number_of_bids, b.reserve_price, b.final_price,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id LEFT JOIN artworks w ON w.artwork_id = a.artwork_id),
r AS (SELECT artist_id, count(*) AS n, avg(number_of_bids) AS bids,
             quantile_cont(CASE WHEN reserve_price > 0 AND final_price IS NOT NULL
                                THEN (final_price - reserve_price) / reserve_price END, 0.5) AS prem
      FROM lots WHERE sale_date >= DATE '2022-01-01' AND artist_id IS NOT NULL GROUP BY 1)
SELECT a.artist_id, CAST(coalesce(r.n, 0) AS BIGINT) AS sales_3y, coalesce(r.bids, 0.0) AS bids_mean,
       coalesce(r.prem, 0.0) AS median_premium
FROM (SELECT DISTINCT artist_id FROM artists) a LEFT JOIN r ON a.artist_id = r.artist_id
