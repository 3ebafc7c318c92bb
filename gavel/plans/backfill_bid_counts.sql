-- Bid counts, with missing ones counted from the individual bids that were kept.
WITH n AS (SELECT bid_data_id, count(DISTINCT bid_id) AS n FROM bidders GROUP BY 1)
SELECT bid_data_id, auction_id, number_of_bids, coalesce(number_of_bids, n) AS number_of_bids_filled,
       CASE WHEN number_of_bids IS NOT NULL THEN 'recorded' WHEN n IS NOT NULL THEN 'counted' ELSE 'missing' END AS bids_source
FROM (SELECT DISTINCT * FROM bid_data) LEFT JOIN n USING (bid_data_id)
