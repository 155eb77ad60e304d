WITH newer AS (
    SELECT * FROM incoming_trips
    UNION ALL
    SELECT * FROM trips WHERE source_file NOT IN (SELECT source_file FROM incoming_trips)
)
SELECT source_file, source_row,
       pulocationid AS pickup_zone_key, dolocationid AS dropoff_zone_key,
       strftime(tpep_pickup_datetime, '%Y%m%d')::INT AS pickup_date_key,
       strftime(tpep_dropoff_datetime, '%Y%m%d')::INT AS dropoff_date_key,
       passenger_count, trip_distance, fare_amount, total_amount,
       tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts
FROM newer
