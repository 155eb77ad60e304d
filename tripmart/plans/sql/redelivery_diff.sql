WITH files AS (
    SELECT 'loaded' AS folder, * FROM trips
    UNION ALL
    SELECT 'incoming', * FROM incoming_trips
)
SELECT source_file,
       tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       passenger_count, trip_distance, fare_amount, total_amount,
       count(*) FILTER (folder = 'loaded') AS old_copies,
       count(*) FILTER (folder = 'incoming') AS new_copies
FROM files
WHERE source_file IN (SELECT source_file FROM trips)
  AND source_file IN (SELECT source_file FROM incoming_trips)
GROUP BY ALL
HAVING old_copies <> new_copies
