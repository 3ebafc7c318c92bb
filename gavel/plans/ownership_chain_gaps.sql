-- Mean months between consecutive ownership spells.
WITH s AS (
  SELECT artwork_id, ownership_id,
         CASE WHEN regexp_full_match(substr(ownership_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(ownership_start, 1, 10), '%Y-%m-%d') AS DATE) END AS st,
         CASE WHEN regexp_full_match(substr(ownership_end, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(ownership_end, 1, 10), '%Y-%m-%d') AS DATE) END AS en
  FROM ownership),
n AS (SELECT *, lead(st) OVER (PARTITION BY artwork_id ORDER BY st ASC NULLS LAST, en ASC NULLS LAST,
                               ownership_id) AS nxt FROM s),
g AS (SELECT artwork_id, CASE WHEN en IS NOT NULL AND nxt IS NOT NULL
                              THEN greatest(date_diff('day', en, nxt) / 30.4375, 0.0) END AS gap FROM n)
SELECT artwork_id, count(gap) AS pairs, coalesce(avg(gap), 0.0) AS mean_gap_months FROM g GROUP BY 1
