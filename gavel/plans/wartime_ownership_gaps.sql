-- Runs of days from 1933 to 1945 that no known ownership covers, day by day.
WITH w AS (SELECT artwork_id, greatest(DATE '1933-01-01', coalesce(make_date(year_created, 1, 1), DATE '1933-01-01')) AS begin
           FROM artworks WHERE year_created IS NULL OR year_created <= 1945),
o AS (
  SELECT artwork_id, CASE WHEN regexp_full_match(substr(ownership_start, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN CAST(try_strptime(substr(ownership_start, 1, 10), '%Y-%m-%d') AS DATE) END AS since,
         CASE WHEN ownership_end IS NULL THEN DATE '9999-01-01' WHEN regexp_full_match(substr(ownership_end, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(ownership_end, 1, 10), '%Y-%m-%d') AS DATE) END AS until
  FROM ownership WHERE collector_museum_id IS NOT NULL),
p AS (
  SELECT DISTINCT provenance_id, artwork_id, CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                  THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS day FROM provenance),
c AS (SELECT artwork_id, CAST(unnest(generate_series(greatest(since, DATE '1933-01-01'), least(until, DATE '1945-12-31'), INTERVAL 1 DAY)) AS DATE) AS day
      FROM o WHERE until >= since AND until >= DATE '1933-01-01' AND since <= DATE '1945-12-31'),
d AS (SELECT artwork_id, CAST(unnest(generate_series(begin, DATE '1945-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM w),
f AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY artwork_id ORDER BY day) AS INT) AS run FROM d ANTI JOIN c USING (artwork_id, day)),
g AS (SELECT artwork_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days FROM f GROUP BY artwork_id, run)
SELECT g.*, (SELECT count(*) FROM p WHERE p.artwork_id = g.artwork_id AND p.day BETWEEN gap_start AND gap_end) AS records FROM g
