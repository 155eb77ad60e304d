SELECT strftime(tpep_pickup_datetime, '%Y%m%d')::INT AS pickup_date_key,
       pulocationid AS pickup_zone_key,
       count(*) AS trip_count,
       sum(trip_distance::DECIMAL(28, 2))::DOUBLE AS distance_sum,
       count(trip_distance) AS distance_count
FROM trips
GROUP BY ALL
