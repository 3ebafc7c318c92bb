-- Published values against the sales that followed them.
WITH s AS (
  SELECT a.artwork_id, b.final_price,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM (SELECT DISTINCT * FROM bid_data) b JOIN (SELECT DISTINCT * FROM auctions) a ON a.auction_id = b.auction_id WHERE b.final_price > 0)
SELECT fetched_at, lower(trim(regexp_replace(medium, '\s+', ' ', 'g'))) AS medium_clean, count(*) AS sales,
       avg(CAST(final_price BETWEEN v.lower AND v.upper AS INT)) AS coverage, avg(confidence) AS promised,
       avg(abs(ln(1 + final_price) - ln(1 + ensemble_value))) AS mae_log, avg(ln(1 + final_price) - ln(1 + ensemble_value)) AS bias_log,
       avg(CAST(abs(ensemble_value - final_price) <= 0.2 * final_price AS INT)) AS within_20
FROM s JOIN artworks USING (artwork_id) JOIN valuations v USING (artwork_id)
WHERE artist_id IS NOT NULL AND ensemble_value >= 0 AND v.lower IS NOT NULL AND v.upper IS NOT NULL AND sale_date > CAST(fetched_at AS DATE) GROUP BY 1, 2
