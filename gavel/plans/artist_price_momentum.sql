-- Trend of log quarterly median price over each artist's last eight observed quarters.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
lots AS (
  SELECT coalesce(a.artist_id, w.artist_id) AS artist_id, b.final_price,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id LEFT JOIN artworks w ON w.artwork_id = a.artwork_id),
q AS (SELECT artist_id, last_day(date_trunc('quarter', sale_date) + INTERVAL 2 MONTH) AS qe,
             quantile_cont(CASE WHEN final_price > 0 THEN final_price END, 0.5) AS med
      FROM lots WHERE sale_date IS NOT NULL AND artist_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY qe DESC) AS rn FROM q),
k AS (SELECT artist_id, qe, ln(1 + med) AS yv,
             row_number() OVER (PARTITION BY artist_id ORDER BY qe) - 1 AS pos
      FROM r WHERE rn <= 8 AND med IS NOT NULL),
m AS (SELECT artist_id, count(*) AS points, CASE WHEN count(*) >= 2 THEN regr_slope(yv, pos) ELSE 0.0 END AS momentum
      FROM k GROUP BY 1)
SELECT d.artist_id, CAST(coalesce(m.points, 0) AS BIGINT) AS points, coalesce(m.momentum, 0.0) AS momentum
FROM (SELECT DISTINCT artist_id FROM q) d LEFT JOIN m ON m.artist_id = d.artist_id
