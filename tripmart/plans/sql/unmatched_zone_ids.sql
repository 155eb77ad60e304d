WITH uses AS (
    SELECT 'pickup' AS zone_role, pulocationid AS location_id, tpep_pickup_datetime AS seen
    FROM trips
    UNION ALL
    SELECT 'dropoff', dolocationid, tpep_dropoff_datetime FROM trips
), unmatched AS (
    SELECT zone_role, location_id, count(*) AS trip_count,
           min(seen) AS first_seen, max(seen) AS last_seen
    FROM uses ANTI JOIN zones ON location_id = locationid
    GROUP BY ALL
)
SELECT *, EXISTS (FROM zone_downloads WHERE locationid = location_id) AS in_later_download
FROM unmatched
