-- The published valuation for each request, if its artwork has one.
SELECT r.request_id, r.artwork_id, v.artwork_id IS NOT NULL AS found, v.ensemble_value, v.lower, v.upper,
       coalesce(v.confidence, 0.0) AS confidence, v.fetched_at
FROM valuation_requests r LEFT JOIN valuations v ON v.artwork_id = r.artwork_id
