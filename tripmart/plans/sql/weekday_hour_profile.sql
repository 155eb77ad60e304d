SELECT ifnull(service_zone, 'Unknown') AS service_zone,
       strftime(tpep_pickup_datetime, '%A') AS weekday,
       hour(tpep_pickup_datetime)::INT AS pickup_hour,
       count(*) AS trip_count, count(DISTINCT tpep_pickup_datetime::DATE) AS active_days,
       sum(passenger_count)::BIGINT AS passengers,
       sum(trip_distance::DECIMAL(28, 2) * 100) / (count(trip_distance) * 100) AS avg_distance
FROM trips LEFT JOIN zones ON pulocationid = locationid
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
