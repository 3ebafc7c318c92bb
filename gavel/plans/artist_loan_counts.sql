-- Loans per artist since 2022.
WITH l AS (SELECT DISTINCT * FROM loans),
d AS (
  SELECT coalesce(l.artist_id, w.artist_id) AS artist_id
  FROM l LEFT JOIN artworks w ON w.artwork_id = l.artwork_id
  WHERE (CASE WHEN regexp_full_match(substr(l.loan_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(l.loan_date, 1, 10), '%Y-%m-%d') AS DATE) END) >= DATE '2022-01-01'),
c AS (SELECT artist_id, count(*) AS n FROM d WHERE artist_id IS NOT NULL GROUP BY 1)
SELECT a.artist_id, CAST(coalesce(c.n, 0) AS BIGINT) AS loans_3y
FROM (SELECT DISTINCT artist_id FROM artists) a LEFT JOIN c ON a.artist_id = c.artist_id
