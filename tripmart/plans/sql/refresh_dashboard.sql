WITH day_zones AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid, count(*) AS trip_count,
           sum(trip_distance::DECIMAL(28, 2))::DOUBLE AS distance_sum,
           count(trip_distance) AS distance_count
    FROM trips
    GROUP BY ALL
)
SELECT pickup_date, ifnull(borough, 'Unknown') AS borough, ifnull(zone, 'Unknown') AS pickup_zone,
       trip_count, distance_sum, distance_count
FROM day_zones LEFT JOIN zones ON pulocationid = locationid
