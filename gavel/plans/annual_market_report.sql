-- The art market by year, region and medium, with all subtotals.
WITH l AS (
  SELECT b.*, a.auction_house_id, a.artwork_id,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM (SELECT DISTINCT * FROM bid_data) b JOIN (SELECT DISTINCT * FROM auctions) a ON a.auction_id = b.auction_id),
s AS (
  SELECT year(sale_date) AS year, coalesce(lower(trim(split_part(location, ',', -1), E' \t\n')), 'MISSING') AS region,
         coalesce(lower(trim(regexp_replace(medium, '\s+', ' ', 'g'))), 'MISSING') AS medium, w.artist_id, final_price,
         NOT coalesce(reserve_price > 0, false) OR coalesce(final_price >= reserve_price, false) AS sold
  FROM l LEFT JOIN houses USING (auction_house_id) LEFT JOIN artworks w ON w.artwork_id = l.artwork_id WHERE sale_date IS NOT NULL),
g AS (
  SELECT year, CASE WHEN grouping(region) = 1 THEN 'ALL' ELSE region END AS region, CASE WHEN grouping(medium) = 1 THEN 'ALL' ELSE medium END AS medium,
         count(*) AS lots, count(*) FILTER (WHERE sold) AS sold_lots, coalesce(sum(final_price) FILTER (WHERE sold AND final_price > 0), 0.0) AS turnover,
         quantile_cont(final_price, 0.5) FILTER (WHERE sold AND final_price > 0) AS median_price, count(DISTINCT artist_id) FILTER (WHERE sold) AS artists
  FROM s GROUP BY GROUPING SETS ((year, region, medium), (year, region), (year, medium), (year)))
SELECT g.*, g.turnover / nullif(p.turnover, 0) - 1 AS growth
FROM g LEFT JOIN g p ON p.year = g.year - 1 AND p.region = g.region AND p.medium = g.medium
