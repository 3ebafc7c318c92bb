-- Lots, median and total hammer price per house and quarter.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
lots AS (
  SELECT a.auction_house_id, b.final_price,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id)
SELECT auction_house_id, CAST(last_day(date_trunc('quarter', sale_date) + INTERVAL 2 MONTH) AS DATE) AS quarter_end,
       count(*) AS lots, quantile_cont(final_price, 0.5) AS median_price,
       coalesce(sum(final_price), 0.0) AS total_price
FROM lots WHERE auction_house_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
