-- Works, insurance and creation years per artist, listed or not.
WITH w AS (SELECT artist_id, count(*) AS n, sum(insurance_value) AS s, avg(insurance_value) AS m,
                  min(year_created) AS fy, max(year_created) AS ly
           FROM artworks WHERE artist_id IS NOT NULL GROUP BY 1),
l AS (SELECT DISTINCT artist_id FROM artists)
SELECT coalesce(l.artist_id, w.artist_id) AS artist_id, l.artist_id IS NOT NULL AS in_artists,
       CAST(coalesce(w.n, 0) AS BIGINT) AS num_artworks, coalesce(w.s, 0.0) AS insurance_sum,
       w.m AS insurance_mean, w.fy AS first_year, w.ly AS last_year
FROM l FULL OUTER JOIN w ON l.artist_id = w.artist_id
