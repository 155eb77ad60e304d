WITH measured AS (
    SELECT unnest(['passenger_count', 'trip_distance', 'fare_amount', 'total_amount']) AS measure,
           unnest([passenger_count::DOUBLE, trip_distance, fare_amount, total_amount]) AS value,
           source_row
    FROM trips
)
SELECT measure, count(source_row) AS fact_rows, count(value) AS rows_with_value,
       fact_rows - rows_with_value AS rows_with_null, count(*) FILTER (value = 0) AS rows_with_zero
FROM unnest(['passenger_count', 'trip_distance', 'fare_amount', 'total_amount']) wanted (measure)
LEFT JOIN measured USING (measure)
GROUP BY measure
