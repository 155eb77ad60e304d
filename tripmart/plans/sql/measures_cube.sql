SELECT ['month', 'year', 'all'][grouping(year) + grouping(month) + 1] AS time_level,
       ['zone', 'borough', 'all'][grouping(borough) + grouping(zone) + 1] AS place_level,
       year, month, borough, zone,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS passengers,
       sum(trip_distance::DECIMAL(28, 2))::DOUBLE AS distance_sum,
       sum(fare_amount::DECIMAL(28, 2))::DOUBLE AS fare_sum,
       sum(total_amount::DECIMAL(28, 2))::DOUBLE AS total_sum
FROM (
    SELECT year(tpep_pickup_datetime)::INT AS year, month(tpep_pickup_datetime)::INT AS month, *
    FROM trips LEFT JOIN zones ON pulocationid = locationid
)
GROUP BY ROLLUP (year, month), ROLLUP (borough, zone)
HAVING trip_count > 0
