WITH counted AS (
    SELECT 'dim_zone' AS table_name, count(*) AS row_count,
           count(DISTINCT locationid) AS distinct_keys, count(*) - count(locationid) AS null_keys
    FROM zones
    UNION ALL
    SELECT 'fact_trip', count(*), count(*), 0 FROM trips
    UNION ALL
    SELECT 'latest_lookup', count(*), count(DISTINCT locationid), count(*) - count(locationid)
    FROM zone_downloads
    WHERE downloaded_at = (SELECT max(downloaded_at) FROM zone_downloads)
    UNION ALL
    SELECT 'trip_events', count(*), count(DISTINCT event_id), count(*) - count(event_id)
    FROM trip_events
)
SELECT *, row_count = distinct_keys AS is_unique FROM counted
