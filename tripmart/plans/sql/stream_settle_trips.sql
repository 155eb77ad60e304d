WITH records AS (
    SELECT true AS is_filed, * FROM trips
    UNION ALL BY NAME
    SELECT DISTINCT false AS is_filed, * FROM trip_events WHERE tpep_pickup_datetime IS NOT NULL
), paired AS (
    SELECT tpep_pickup_datetime, pulocationid, trip_distance, count(*) FILTER (is_filed) AS filed,
           greatest(filed, count(*) - filed) AS counted
    FROM records
    GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
             passenger_count, trip_distance, fare_amount, total_amount
)
SELECT strftime(tpep_pickup_datetime, '%Y%m%d')::INT AS pickup_date_key,
       pulocationid AS pickup_zone_key,
       sum(counted)::BIGINT AS trip_count,
       sum(trip_distance::DECIMAL(18, 2) * counted)::DOUBLE AS distance_sum,
       sum(if(trip_distance IS NULL, 0, counted))::BIGINT AS distance_count,
       sum(counted - filed)::BIGINT AS provisional_trips
FROM paired
GROUP BY ALL
