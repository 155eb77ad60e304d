SELECT year(tpep_pickup_datetime)::INT AS year, month(tpep_pickup_datetime)::INT AS month,
       ifnull(borough, 'Ukendt') AS pickup_borough, count(*) AS trip_count,
       round(sum(trip_distance::DECIMAL(28, 2) * 100) / count(trip_distance)) / 100 AS avg_distance
FROM trips LEFT JOIN zones ON pulocationid = locationid
GROUP BY year, month, borough
ORDER BY year, month, trip_count DESC, borough
