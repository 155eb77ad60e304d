SELECT source_file, strftime(tpep_pickup_datetime, '%Y%m%d')::INT AS pickup_date_key,
       count(*) AS fact_rows, count(DISTINCT source_row) AS distinct_positions,
       sum(trip_distance::DECIMAL(28, 2))::DOUBLE AS distance_sum
FROM trips
GROUP BY ALL
