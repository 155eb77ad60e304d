SELECT source_file, source_row,
       origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       origin.service_zone AS pickup_service_zone,
       goal.borough AS dropoff_borough, goal.zone AS dropoff_zone,
       goal.service_zone AS dropoff_service_zone,
       tpep_pickup_datetime::DATE AS pickup_date, strftime(pickup_date, '%A') AS pickup_weekday,
       tpep_dropoff_datetime::DATE AS dropoff_date, strftime(dropoff_date, '%A') AS dropoff_weekday,
       passenger_count, trip_distance, fare_amount, total_amount
FROM trips
LEFT JOIN zones origin ON pulocationid = origin.locationid
LEFT JOIN zones goal ON dolocationid = goal.locationid
