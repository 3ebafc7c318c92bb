-- Distinct owners per artwork and the share that are museums.
SELECT artwork_id, count(DISTINCT collector_museum_id) AS owners_count,
       CASE WHEN count(DISTINCT collector_museum_id) > 0
            THEN count(DISTINCT CASE WHEN starts_with(upper(collector_museum_id), 'MUSEUM-')
                                     THEN collector_museum_id END) / count(DISTINCT collector_museum_id)
            ELSE 0.0 END AS inst_share
FROM ownership GROUP BY artwork_id
