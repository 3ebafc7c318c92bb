-- Recency-weighted mean source credibility per artwork.
WITH p AS (SELECT DISTINCT * FROM provenance WHERE artwork_id IS NOT NULL),
r AS (
  SELECT artwork_id,
         coalesce(CASE lower(trim(source))
           WHEN 'catalogue raisonne' THEN 1.0 WHEN 'catalogue raisonné' THEN 1.0
           WHEN 'museum record' THEN 0.95 WHEN 'museum records' THEN 0.95
           WHEN 'archival record' THEN 0.9 WHEN 'archive' THEN 0.9 WHEN 'gallery invoice' THEN 0.8
           WHEN 'gallery letter' THEN 0.75 WHEN 'auction catalogue' THEN 0.7 WHEN 'published monograph' THEN 0.7
           WHEN 'exhibition catalogue' THEN 0.65 WHEN 'press clipping' THEN 0.6 WHEN 'private note' THEN 0.4
           WHEN 'oral history' THEN 0.35 END, 0.5) AS w,
         exp(-greatest(coalesce(date_diff('day',
             CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END,
             DATE '2025-12-31') / 365.25, 9.9), 0) / 3) AS d
  FROM p)
SELECT artwork_id, count(*) AS records,
       CASE WHEN sum(d) > 0 THEN sum(w * d) / sum(d) ELSE 0.0 END AS source_cred
FROM r GROUP BY artwork_id
