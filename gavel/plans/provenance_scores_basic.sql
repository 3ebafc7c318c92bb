-- Basic provenance score per artwork.
WITH p AS (SELECT DISTINCT * FROM provenance WHERE artwork_id IS NOT NULL),
g AS (
  SELECT artwork_id, count(*) AS records_count,
         CAST(min(year(CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END)) AS BIGINT) AS earliest_year,
         max(CASE WHEN coalesce(contains(lower(owner), 'museum') OR contains(lower(owner), 'institute')
                  OR contains(lower(owner), 'university'), false) THEN 1 ELSE 0 END) AS institutional_flag,
         max(CASE WHEN coalesce(contains(lower(acquisition_method), 'commissioned')
                  OR contains(lower(acquisition_method), 'bequest')
                  OR contains(lower(acquisition_method), 'gift'), false) THEN 1 ELSE 0 END) AS method_bonus_flag
  FROM p GROUP BY 1),
a AS (SELECT *, CAST(coalesce(greatest(2024 - earliest_year, 0), 0) AS BIGINT) AS age_years FROM g),
b AS (SELECT min(records_count) r0, max(records_count) r1, min(age_years) g0, max(age_years) g1 FROM a)
SELECT artwork_id, records_count, earliest_year, age_years, CAST(institutional_flag AS BIGINT) AS institutional_flag,
       CAST(method_bonus_flag AS BIGINT) AS method_bonus_flag,
       CAST(round_even(100.0 * least(1.0,
            0.6 * CASE WHEN r1 = r0 THEN 0.0 ELSE (records_count - r0) / (r1 - r0) END
          + 0.4 * CASE WHEN g1 = g0 THEN 0.0 ELSE (age_years - g0) / (g1 - g0) END
          + 0.05 * institutional_flag + 0.05 * method_bonus_flag), 0) AS BIGINT) AS provenance_score
FROM a, b
