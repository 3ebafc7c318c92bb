-- Leading art city flags, exact and normalised.
SELECT gallery_id,
  CAST(coalesce(location IN ('Marenport, Averland', 'Tessaly, Orrin', 'Valdoro, Pell', 'Haldane, Kelm',
                             'São Aurel, Dastria'), false) AS BIGINT) AS flag_exact,
  CAST(coalesce(lower(regexp_replace(location, '^[ \t]+|[ \t]+$', '', 'g')) IN
       ('marenport, averland', 'tessaly, orrin', 'valdoro, pell', 'haldane, kelm', 'são aurel, dastria'), false)
       AS BIGINT) AS flag_normalized
FROM galleries
