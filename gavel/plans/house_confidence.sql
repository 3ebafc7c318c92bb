-- Confidence from lot volume and recency of the latest sale.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
lots AS (
  SELECT a.auction_house_id,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id),
m AS (SELECT auction_house_id, count(*) AS lots_total, max(sale_date) AS last_sale_date FROM lots
      WHERE sale_date IS NOT NULL AND auction_house_id IN (SELECT auction_house_id FROM houses) GROUP BY 1)
SELECT auction_house_id, lots_total, last_sale_date,
       round_even((0.6 * least(lots_total / 50.0, 1.0)
        + 0.4 * exp(-greatest(date_diff('day', last_sale_date, DATE '2025-12-31') / 365.25, 0) / 3)) * 1000, 0)
        / 1000 AS confidence
FROM m
