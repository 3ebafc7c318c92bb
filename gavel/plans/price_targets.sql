-- Priced lots of artworks with a known artist.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions)
SELECT b.bid_data_id, b.auction_id, a.artwork_id, w.artist_id,
       CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date,
       b.final_price
FROM b JOIN a ON a.auction_id = b.auction_id JOIN artworks w ON w.artwork_id = a.artwork_id
WHERE w.artist_id IS NOT NULL AND b.final_price > 0
