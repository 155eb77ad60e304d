SELECT source_file,
       if(row_number() OVER (ORDER BY source_file) <= count(*) OVER () // 2, 1, 2) AS loaded_by_run,
       count(*) AS fact_rows,
       count(trip_distance) AS distance_count,
       sum(trip_distance::DECIMAL(28, 2))::DOUBLE AS distance_sum
FROM trips
GROUP BY source_file
