SELECT DISTINCT event_id, sent_at,
       tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       passenger_count, trip_distance, fare_amount, total_amount
FROM trip_events
WHERE tpep_pickup_datetime IS NOT NULL
