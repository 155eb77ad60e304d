SELECT min(source_file) AS first_file,
       first(source_row ORDER BY source_file, source_row) AS first_row,
       tpep_pickup_datetime AS pickup_ts, pulocationid AS pickup_location_id,
       count(*) AS copies, count(DISTINCT source_file) AS file_count
FROM trips
GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
         passenger_count, trip_distance, fare_amount, total_amount
HAVING copies >= 2
