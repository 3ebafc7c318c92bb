-- Artworks with ownership or provenance evidence.
WITH o AS (SELECT DISTINCT artwork_id FROM ownership WHERE artwork_id IS NOT NULL),
p AS (SELECT DISTINCT artwork_id FROM provenance WHERE artwork_id IS NOT NULL)
SELECT coalesce(o.artwork_id, p.artwork_id) AS artwork_id, o.artwork_id IS NOT NULL AS in_ownership,
       p.artwork_id IS NOT NULL AS in_provenance
FROM o FULL OUTER JOIN p ON o.artwork_id = p.artwork_id
