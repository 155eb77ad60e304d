SELECT pulocationid AS pickup_location_id, count(*) AS trip_count,
       round(sum(trip_distance::DECIMAL(28, 2) * 100) / count(trip_distance)) / 100 AS avg_distance
FROM trips
GROUP BY ALL
ORDER BY trip_count DESC, pickup_location_id
LIMIT 10
