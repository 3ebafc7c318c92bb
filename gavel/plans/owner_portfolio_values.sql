-- Works, values and underinsured works that each owner holds at the end of 2025.
WITH s AS (
  SELECT *, CASE WHEN regexp_full_match(substr(ownership_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(ownership_start, 1, 10), '%Y-%m-%d') AS DATE) END AS since,
         CASE WHEN regexp_full_match(substr(ownership_end, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(ownership_end, 1, 10), '%Y-%m-%d') AS DATE) END AS until
  FROM ownership),
l AS (SELECT *, row_number() OVER (PARTITION BY artwork_id ORDER BY since DESC NULLS LAST, ownership_id DESC) AS n FROM s)
SELECT upper(collector_museum_id) AS owner_id, CASE WHEN upper(collector_museum_id) LIKE 'MUSEUM-%' THEN 'museum' ELSE 'collector' END AS owner_type,
       count(*) AS works, count(ensemble_value) AS valued_works, coalesce(sum(ensemble_value), 0.0) AS total_value,
       coalesce(sum(insurance_value), 0.0) AS insured_value, count(*) FILTER (WHERE insurance_value < lower) AS underinsured_works
FROM l LEFT JOIN artworks USING (artwork_id) LEFT JOIN valuations USING (artwork_id)
WHERE n = 1 AND collector_museum_id IS NOT NULL AND (until IS NULL OR until > DATE '2025-12-31') GROUP BY 1, 2
