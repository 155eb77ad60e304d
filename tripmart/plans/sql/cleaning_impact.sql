WITH judged AS (
    SELECT *, CASE
        WHEN row_number() OVER (
            PARTITION BY tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                         passenger_count, trip_distance, fare_amount, total_amount
        ) > 1 THEN 'copy'
        WHEN total_amount < 0 THEN 'reversal'
        WHEN trip_distance > 0 AND trip_distance <= 100
            AND tpep_dropoff_datetime > tpep_pickup_datetime
            AND tpep_dropoff_datetime <= tpep_pickup_datetime + INTERVAL 24 HOUR THEN 'clean'
        ELSE 'implausible'
        END AS kind
    FROM trips
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month_start, count(*) AS trip_count,
       count(*) FILTER (kind = 'copy') AS surplus_copies,
       count(*) FILTER (kind = 'reversal') AS reversals,
       count(*) FILTER (kind = 'implausible') AS implausible,
       count(*) FILTER (kind = 'clean') AS clean_trips,
       sum(trip_distance::DECIMAL(28, 2) * 100) / (count(trip_distance) * 100) AS avg_distance,
       sum(trip_distance::DECIMAL(28, 2) * 100) FILTER (kind = 'clean')
           / (clean_trips * 100) AS clean_avg_distance
FROM judged
GROUP BY ALL
