-- Market score of each auction house from clearance, bids, premium and depth.
WITH b AS (SELECT DISTINCT * FROM bid_data),
a AS (SELECT DISTINCT * FROM auctions),
lots AS (
  SELECT b.bid_data_id, b.number_of_bids, b.reserve_price, b.final_price, a.auction_house_id,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id),
hl AS (
  SELECT *, coalesce(reserve_price > 0, false) AS has_reserve FROM lots
  WHERE sale_date IS NOT NULL AND auction_house_id IN (SELECT auction_house_id FROM houses)),
o AS (
  SELECT *, (NOT has_reserve) OR coalesce(final_price >= reserve_price, false) AS sold,
         CASE WHEN has_reserve AND final_price IS NOT NULL
              THEN (final_price - reserve_price) / reserve_price END AS premium
  FROM hl),
m AS (
  SELECT auction_house_id,
         count(*) AS lots_total,
         count(*) FILTER (WHERE has_reserve) AS lots_with_reserve,
         count(*) FILTER (WHERE sold) AS lots_sold,
         CASE WHEN count(*) FILTER (WHERE has_reserve) > 0
              THEN CAST(count(*) FILTER (WHERE sold) AS DOUBLE) / count(*) FILTER (WHERE has_reserve) END AS clearance_rate,
         avg(number_of_bids) AS avg_bids,
         coalesce(quantile_cont(premium, 0.5), 0.0) AS median_premium,
         coalesce(CASE WHEN sum(final_price) FILTER (WHERE sale_date >= DATE '2022-01-01') > -1
                       THEN ln(1 + sum(final_price) FILTER (WHERE sale_date >= DATE '2022-01-01')) END, 0.0) AS depth_index
  FROM o GROUP BY auction_house_id),
q AS (
  SELECT quantile_cont(clearance_rate, [0.01, 0.99]) AS qc, quantile_cont(avg_bids, [0.01, 0.99]) AS qb,
         quantile_cont(median_premium, [0.01, 0.99]) AS qp, quantile_cont(depth_index, [0.01, 0.99]) AS qd
  FROM m),
n AS (
  SELECT m.*,
    coalesce(CASE WHEN qc[1] IS NULL OR qc[2] <= qc[1] THEN 0.0 WHEN clearance_rate IS NULL THEN NULL
                  ELSE (least(greatest(clearance_rate, qc[1]), qc[2]) - qc[1]) / (qc[2] - qc[1]) END, 0.0) AS wc,
    CASE WHEN avg_bids IS NULL THEN NULL WHEN qb[1] IS NULL OR qb[2] <= qb[1] THEN 0.0
         ELSE (least(greatest(avg_bids, qb[1]), qb[2]) - qb[1]) / (qb[2] - qb[1]) END AS wb,
    CASE WHEN qp[1] IS NULL OR qp[2] <= qp[1] THEN 0.0
         ELSE (least(greatest(median_premium, qp[1]), qp[2]) - qp[1]) / (qp[2] - qp[1]) END AS wp,
    CASE WHEN qd[1] IS NULL OR qd[2] <= qd[1] THEN 0.0
         ELSE (least(greatest(depth_index, qd[1]), qd[2]) - qd[1]) / (qd[2] - qd[1]) END AS wd
  FROM m, q),
s AS (SELECT *, 100.0 * (0.30 * wc + 0.25 * wb + 0.25 * wp + 0.20 * wd) AS raw FROM n)
SELECT auction_house_id, lots_total, lots_with_reserve, lots_sold, clearance_rate, avg_bids,
       median_premium, depth_index,
       round_even(raw * 100, 0) / 100 AS auction_house_score,
       CASE WHEN raw >= 66.6667 THEN 'Tier 1' WHEN raw >= 33.3333 THEN 'Tier 2' ELSE 'Tier 3' END AS auction_house_tier
FROM s
