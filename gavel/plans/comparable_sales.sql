-- The five sales closest in size to each artwork, of other works by the same artist in the same medium.
WITH w AS (
  SELECT artwork_id, artist_id, greatest(artwork_length, 0) * greatest(artwork_width, 0) AS area,
         lower(trim(regexp_replace(medium, '\s+', ' ', 'g'))) AS medium
  FROM artworks WHERE artwork_length IS NOT NULL AND artwork_width IS NOT NULL),
b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
s AS (
  SELECT b.bid_data_id, a.artwork_id, b.final_price,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id WHERE b.final_price > 0),
p AS (
  SELECT w.artwork_id, s.bid_data_id, s.artwork_id AS sold_artwork_id, s.sale_date, s.final_price,
         round_even(abs(ln(1 + w.area) - ln(1 + o.area)), 6) AS size_gap
  FROM w JOIN w o ON o.artist_id = w.artist_id AND o.medium = w.medium AND o.artwork_id <> w.artwork_id
  JOIN s ON s.artwork_id = o.artwork_id WHERE s.sale_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY artwork_id ORDER BY size_gap, sale_date DESC, bid_data_id) AS rank FROM p)
SELECT artwork_id, rank, bid_data_id, sold_artwork_id, sale_date, final_price, size_gap FROM r WHERE rank <= 5
