-- Levels of artwork medium with their one-hot slots.
WITH l AS (SELECT coalesce(regexp_replace(lower(regexp_replace(medium, '\s+', ' ', 'g')), '^ | $', '', 'g'),
                           'MISSING') AS level FROM artworks),
c AS (SELECT level, count(*) AS count FROM l GROUP BY 1)
SELECT level, CAST(row_number() OVER (ORDER BY level COLLATE "C") - 1 AS BIGINT) AS slot, count FROM c
