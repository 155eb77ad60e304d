SELECT count(*) AS total_trips,
       sum(trip_distance::DECIMAL(28, 2) * 100) / (count(trip_distance) * 100) AS avg_distance
FROM trips LEFT JOIN zones ON pulocationid = locationid
