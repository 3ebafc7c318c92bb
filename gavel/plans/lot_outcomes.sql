-- Reserve, sale and premium of every lot.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions)
SELECT b.bid_data_id, b.auction_id, a.auction_house_id,
       coalesce(b.reserve_price > 0, false) AS has_reserve,
       NOT coalesce(b.reserve_price > 0, false) OR coalesce(b.final_price >= b.reserve_price, false) AS sold,
       CASE WHEN coalesce(b.reserve_price > 0, false) AND b.final_price IS NOT NULL
            THEN (b.final_price - b.reserve_price) / b.reserve_price END AS premium
FROM b JOIN a ON a.auction_id = b.auction_id
