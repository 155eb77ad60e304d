WITH pickups AS (
    SELECT * FROM trips LEFT JOIN zones ON pulocationid = locationid
), counted(report, time, name, amount) AS (
    SELECT 'pickup_borough', tpep_pickup_datetime, borough, trip_distance
    FROM pickups WHERE locationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    UNION ALL
    SELECT 'dropoff_borough', tpep_dropoff_datetime, borough, total_amount
    FROM trips JOIN zones ON dolocationid = locationid WHERE tpep_dropoff_datetime IS NOT NULL
    UNION ALL
    SELECT 'borough_rollup', tpep_pickup_datetime, borough, trip_distance FROM pickups
    UNION ALL
    SELECT 'zone_rollup', tpep_pickup_datetime, zone, trip_distance FROM pickups
)
SELECT report, year(time)::INT AS year, month(time)::INT AS month,
       if(report LIKE '%rollup', ifnull(name, 'Ukendt'), name) AS label, count(*) AS trip_count,
       round(sum(amount::DECIMAL(28, 2) * 100) / count(amount)) / 100 AS mean_value
FROM counted
GROUP BY report, year, month, name
QUALIFY report <> 'zone_rollup'
     OR row_number() OVER (PARTITION BY report ORDER BY year, month, trip_count DESC, name) <= 20
