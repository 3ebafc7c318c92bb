-- Market-wide quantiles of hammer prices.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
v AS (SELECT b.final_price FROM b JOIN a ON a.auction_id = b.auction_id WHERE b.final_price IS NOT NULL),
q AS (SELECT quantile_cont(final_price, [0.01, 0.25, 0.5, 0.75, 0.99]) AS qs FROM v)
SELECT unnest([0.01, 0.25, 0.5, 0.75, 0.99]) AS p, unnest(qs) AS value FROM q
