-- Basic house score from yearly volume and age.
WITH h AS (SELECT auction_house_id, min(founded_year) AS earliest_year,
                  coalesce(max(annual_auctions), 0) AS annual_auctions FROM houses GROUP BY 1),
g AS (SELECT *, CAST(coalesce(greatest(2025 - earliest_year, 0), 0) AS BIGINT) AS age_years FROM h),
b AS (SELECT min(annual_auctions) a0, max(annual_auctions) a1, min(age_years) g0, max(age_years) g1 FROM g),
s AS (SELECT g.*, 100.0 * (0.7 * CASE WHEN a1 = a0 OR a1 IS NULL THEN 0.0 ELSE (annual_auctions - a0) / (a1 - a0) END
                          + 0.3 * CASE WHEN g1 = g0 OR g1 IS NULL THEN 0.0 ELSE (age_years - g0) / (g1 - g0) END)
             AS auction_house_score FROM g, b)
SELECT auction_house_id, earliest_year, age_years, annual_auctions, auction_house_score,
       CASE WHEN auction_house_score >= 100.0 * 2 / 3 THEN 'Tier 1' WHEN auction_house_score >= 100.0 / 3
            THEN 'Tier 2' ELSE 'Tier 3' END AS auction_house_tier
FROM s
