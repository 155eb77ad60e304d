SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month_start,
       ifnull(borough, 'Unknown') AS borough,
       count(*) AS trip_count,
       sum(trip_distance::DECIMAL(28, 2) * 100) / (count(trip_distance) * 100) AS avg_distance
FROM (SELECT DISTINCT * FROM trip_events) LEFT JOIN zones ON pulocationid = locationid
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
