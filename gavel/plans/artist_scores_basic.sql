-- Basic artist reputation from insurance, provenance scores, output, signatures and age of works.
WITH p AS (SELECT DISTINCT * FROM provenance WHERE artwork_id IS NOT NULL),
pg AS (
  SELECT artwork_id, count(*) AS rc,
         coalesce(greatest(2024 - min(year(CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END)), 0), 0) AS ag,
         max(CASE WHEN coalesce(contains(lower(owner), 'museum') OR contains(lower(owner), 'institute')
                  OR contains(lower(owner), 'university'), false) THEN 1 ELSE 0 END) AS fi,
         max(CASE WHEN coalesce(contains(lower(acquisition_method), 'commissioned')
                  OR contains(lower(acquisition_method), 'bequest')
                  OR contains(lower(acquisition_method), 'gift'), false) THEN 1 ELSE 0 END) AS fm
  FROM p GROUP BY 1),
pb AS (SELECT min(rc) r0, max(rc) r1, min(ag) g0, max(ag) g1 FROM pg),
ps AS (SELECT artwork_id, round_even(100.0 * least(1.0,
            0.6 * CASE WHEN r1 = r0 THEN 0.0 ELSE (rc - r0) / (r1 - r0) END
          + 0.4 * CASE WHEN g1 = g0 THEN 0.0 ELSE (ag - g0) / (g1 - g0) END + 0.05 * fi + 0.05 * fm), 0) AS ps
       FROM pg, pb),
w AS (
  SELECT w.artist_id, count(*) AS n, avg(insurance_value) AS ins,
         avg(CASE WHEN lower(regexp_replace(signed, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 'yes', 'y', 't')
                  THEN 1.0 ELSE 0.0 END) AS sr,
         avg(CASE WHEN year_created IS NOT NULL THEN greatest(2025 - year_created, 0) END) AS ag,
         avg(ps.ps) AS pv
  FROM artworks w LEFT JOIN ps ON ps.artwork_id = w.artwork_id WHERE w.artist_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT coalesce(l.artist_id, w.artist_id) AS artist_id, CAST(coalesce(w.n, 0) AS BIGINT) AS num_artworks,
         ln(1 + coalesce(w.ins, 0.0)) AS il, coalesce(w.pv, 0.0) AS pv, coalesce(w.sr, 0.0) AS sr,
         coalesce(w.ag, 0.0) AS ag
  FROM (SELECT DISTINCT artist_id FROM artists) l FULL OUTER JOIN w ON l.artist_id = w.artist_id),
bd AS (SELECT min(il) i0, max(il) i1, min(pv) p0, max(pv) p1, min(num_artworks) n0, max(num_artworks) n1,
              min(sr) s0, max(sr) s1, min(ag) a0, max(ag) a1 FROM j)
SELECT artist_id, num_artworks, CAST(round_even(100.0 * (
    0.4 * CASE WHEN i1 = i0 THEN 0.0 ELSE (il - i0) / (i1 - i0) END
  + 0.25 * CASE WHEN p1 = p0 THEN 0.0 ELSE (pv - p0) / (p1 - p0) END
  + 0.2 * CASE WHEN n1 = n0 THEN 0.0 ELSE (num_artworks - n0) / (n1 - n0) END
  + 0.1 * CASE WHEN s1 = s0 THEN 0.0 ELSE (sr - s0) / (s1 - s0) END
  + 0.05 * CASE WHEN a1 = a0 THEN 0.0 ELSE (ag - a0) / (a1 - a0) END), 0) AS BIGINT) AS reputation_score
FROM j, bd
