-- Top 20 houses by market score.
WITH b AS (SELECT DISTINCT * FROM bid_data), a AS (SELECT DISTINCT * FROM auctions),
lots AS (
  SELECT b.number_of_bids, b.reserve_price, b.final_price, a.auction_house_id,
         CASE WHEN regexp_full_match(substr(a.date_of_auction, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(a.date_of_auction, 1, 10), '%Y-%m-%d') AS DATE) END AS sale_date
  FROM b JOIN a ON a.auction_id = b.auction_id),
o AS (SELECT *, coalesce(reserve_price > 0, false) AS hr FROM lots
      WHERE sale_date IS NOT NULL AND auction_house_id IN (SELECT auction_house_id FROM houses)),
m AS (
  SELECT auction_house_id,
         CASE WHEN count(*) FILTER (WHERE hr) > 0 THEN CAST(count(*) FILTER (WHERE NOT hr OR coalesce(final_price >= reserve_price, false)) AS DOUBLE) / count(*) FILTER (WHERE hr) END AS c,
         avg(number_of_bids) AS bids,
         coalesce(quantile_cont(CASE WHEN hr AND final_price IS NOT NULL THEN (final_price - reserve_price) / reserve_price END, 0.5), 0.0) AS p,
         coalesce(ln(1 + sum(final_price) FILTER (WHERE sale_date >= DATE '2022-01-01')), 0.0) AS d
  FROM o GROUP BY 1),
q AS (SELECT quantile_cont(c, [0.01, 0.99]) qc, quantile_cont(bids, [0.01, 0.99]) qb,
             quantile_cont(p, [0.01, 0.99]) qp, quantile_cont(d, [0.01, 0.99]) qd FROM m),
s AS (
  SELECT m.auction_house_id, round_even(100.0 * (
      0.30 * coalesce(CASE WHEN qc[2] <= qc[1] THEN 0.0 WHEN c IS NULL THEN NULL ELSE (least(greatest(c, qc[1]), qc[2]) - qc[1]) / (qc[2] - qc[1]) END, 0.0)
    + 0.25 * CASE WHEN bids IS NULL THEN NULL WHEN qb[2] <= qb[1] THEN 0.0 ELSE (least(greatest(bids, qb[1]), qb[2]) - qb[1]) / (qb[2] - qb[1]) END
    + 0.25 * CASE WHEN qp[2] <= qp[1] THEN 0.0 ELSE (least(greatest(p, qp[1]), qp[2]) - qp[1]) / (qp[2] - qp[1]) END
    + 0.20 * CASE WHEN qd[2] <= qd[1] THEN 0.0 ELSE (least(greatest(d, qd[1]), qd[2]) - qd[1]) / (qd[2] - qd[1]) END
  ) * 100, 0) / 100 AS auction_house_score FROM m, q)
SELECT CAST(row_number() OVER (ORDER BY auction_house_score DESC NULLS LAST, s.auction_house_id) AS BIGINT) AS rank,
       s.auction_house_id, h.auction_house_name, h.location, auction_house_score
FROM s JOIN houses h ON h.auction_house_id = s.auction_house_id
ORDER BY rank LIMIT 20
