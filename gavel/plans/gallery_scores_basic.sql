-- Basic gallery score from roster size and a top-city bonus.
WITH g AS (
  SELECT gallery_id, max(number_of_artists) AS number_of_artist,
         max(CAST(coalesce(lower(regexp_replace(location, '^[ \t]+|[ \t]+$', '', 'g')) IN
             ('marenport, averland', 'tessaly, orrin', 'valdoro, pell', 'haldane, kelm', 'são aurel, dastria'),
             false) AS BIGINT)) AS cities_flag
  FROM galleries GROUP BY 1),
b AS (SELECT min(number_of_artist) n0, max(number_of_artist) n1 FROM g)
SELECT gallery_id, number_of_artist, cities_flag,
       CAST(CASE WHEN number_of_artist IS NOT NULL THEN round_even(100.0 * least(1.0,
            CASE WHEN n1 = n0 OR n1 IS NULL THEN 0.0 ELSE (number_of_artist - n0) / (n1 - n0) END
            + 0.4 * cities_flag), 0) END AS BIGINT) AS gallery_score
FROM g, b
