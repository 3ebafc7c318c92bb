-- Rows and distinct keys per input, and rows after each successive inner join.
SELECT * FROM (VALUES
  (1, 'bid_data', (SELECT count(*) FROM bid_data), (SELECT count(DISTINCT auction_id) FROM bid_data),
   (SELECT count(*) FROM bid_data)),
  (2, 'auctions', (SELECT count(*) FROM auctions), (SELECT count(DISTINCT auction_id) FROM auctions),
   (SELECT count(*) FROM bid_data b JOIN auctions a ON a.auction_id = b.auction_id)),
  (3, 'artworks', (SELECT count(*) FROM artworks), (SELECT count(DISTINCT artwork_id) FROM artworks),
   (SELECT count(*) FROM bid_data b JOIN auctions a ON a.auction_id = b.auction_id
                                    JOIN artworks w ON w.artwork_id = a.artwork_id)),
  (4, 'artists', (SELECT count(*) FROM artists), (SELECT count(DISTINCT artist_id) FROM artists),
   (SELECT count(*) FROM bid_data b JOIN auctions a ON a.auction_id = b.auction_id
                                    JOIN artworks w ON w.artwork_id = a.artwork_id
                                    JOIN artists r ON r.artist_id = w.artist_id)),
  (5, 'houses', (SELECT count(*) FROM houses), (SELECT count(DISTINCT auction_house_id) FROM houses),
   (SELECT count(*) FROM bid_data b JOIN auctions a ON a.auction_id = b.auction_id
                                    JOIN artworks w ON w.artwork_id = a.artwork_id
                                    JOIN artists r ON r.artist_id = w.artist_id
                                    JOIN houses h ON h.auction_house_id = a.auction_house_id))
) AS t(step, input, rows, distinct_keys, rows_after_join)
