WITH lookups AS (
    SELECT NULL::TIMESTAMP AS edition, locationid FROM zones
    UNION ALL
    SELECT downloaded_at, locationid FROM zone_downloads
), tried AS (
    SELECT NULL::TIMESTAMP AS downloaded_at UNION SELECT downloaded_at FROM zone_downloads
), offered AS (
    SELECT unnest((SELECT list(downloaded_at) FROM tried)) AS tried_at, * FROM trips
), after_pickup AS (
    SELECT offered.* FROM offered
    LEFT JOIN lookups ON edition IS NOT DISTINCT FROM tried_at AND locationid = pulocationid
), after_both AS (
    SELECT tried_at FROM after_pickup
    LEFT JOIN lookups ON edition IS NOT DISTINCT FROM tried_at AND locationid = dolocationid
), counted AS (
    SELECT downloaded_at,
           (SELECT count(*) FROM trips) AS rows_before,
           (SELECT count(*) FROM after_pickup WHERE tried_at IS NOT DISTINCT FROM downloaded_at)
               AS rows_after_pickup,
           (SELECT count(*) FROM after_both WHERE tried_at IS NOT DISTINCT FROM downloaded_at)
               AS rows_after_all
    FROM tried
)
SELECT *, rows_before = rows_after_pickup AND rows_before = rows_after_all AS passed FROM counted
