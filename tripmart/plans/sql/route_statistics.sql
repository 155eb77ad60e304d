WITH rides AS (
    SELECT *, (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS seconds
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds > 0
)
SELECT pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       count(*) AS trip_count,
       row_number() OVER (PARTITION BY pulocationid ORDER BY count(*) DESC, dolocationid)::INT
           AS destination_rank,
       list_sort(list(seconds))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(seconds))[(9 * count(*) + 9) // 10] AS p90_seconds,
       list_sort(list(trip_distance))[(count(trip_distance) + 1) // 2] AS median_distance
FROM rides
GROUP BY pulocationid, dolocationid
