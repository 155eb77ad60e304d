SELECT borough AS pickup_borough,
       year(tpep_pickup_datetime)::INT AS year, month(tpep_pickup_datetime)::INT AS month,
       count(*) AS trip_count,
       round(sum(trip_distance::DECIMAL(28, 2) * 100) / count(trip_distance)) / 100
           AS avg_distance
FROM trips JOIN zones ON pulocationid = locationid
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
ORDER BY year, month, trip_count DESC, pickup_borough
