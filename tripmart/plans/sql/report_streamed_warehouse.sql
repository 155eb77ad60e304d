WITH counted AS (
    SELECT 'files' AS source, tpep_pickup_datetime AS pickup, pulocationid, trip_distance FROM trips
    UNION ALL
    SELECT 'feed', tpep_pickup_datetime, pulocationid, trip_distance
    FROM (SELECT DISTINCT * FROM trip_events WHERE tpep_pickup_datetime IS NOT NULL)
)
SELECT source, year(pickup)::INT AS year, month(pickup)::INT AS month,
       ifnull(borough, 'Ukendt') AS pickup_borough, count(*) AS trip_count,
       round(sum(trip_distance::DECIMAL(28, 2) * 100) / count(trip_distance)) / 100 AS avg_distance
FROM counted LEFT JOIN zones ON pulocationid = locationid
GROUP BY source, year, month, borough
