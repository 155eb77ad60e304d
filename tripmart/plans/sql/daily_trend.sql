WITH span AS (
    SELECT min(least(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE AS first_day,
           max(greatest(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE AS last_day
    FROM trips
), calendar AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS date_day FROM span
), days AS (
    SELECT date_day, count(source_row) AS trip_count, count(trip_distance) AS distances,
           sum(trip_distance::DECIMAL(28, 2) * 100) AS hundredths
    FROM calendar LEFT JOIN trips ON tpep_pickup_datetime::DATE = date_day
    GROUP BY ALL
)
SELECT date_day, trip_count, hundredths / (distances * 100) AS avg_distance,
       (sum(trip_count) OVER week)::BIGINT AS trips_7d,
       sum(hundredths) OVER week / sum(distances * 100) OVER week AS avg_distance_7d,
       trip_count - lag(trip_count, 7) OVER (ORDER BY date_day) AS week_change
FROM days
WINDOW week AS (ORDER BY date_day ROWS 6 PRECEDING)
