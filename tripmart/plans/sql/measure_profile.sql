WITH files AS (
    SELECT 'loaded' AS folder, * FROM trips
    UNION ALL
    SELECT 'incoming', * FROM incoming_trips
), measured AS (
    SELECT folder, source_file,
           unnest(['passenger_count', 'trip_distance', 'fare_amount', 'total_amount']) AS measure,
           unnest([passenger_count::DOUBLE, trip_distance, fare_amount, total_amount]) AS value
    FROM files
)
SELECT folder, source_file, measure, count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (value < 0) AS negative_count,
       count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value,
       sum(value::DECIMAL(28, 2) * 100) / (count(value) * 100) AS mean_value
FROM measured
GROUP BY ALL
