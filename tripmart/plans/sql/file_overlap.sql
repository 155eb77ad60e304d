WITH files AS (
    SELECT 'loaded' AS folder, * FROM trips
    UNION ALL
    SELECT 'incoming', * FROM incoming_trips
), held AS (
    SELECT DISTINCT folder || '/' || source_file AS label,
           struct_pack(tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                       passenger_count, trip_distance, fare_amount, total_amount) AS trip
    FROM files
    WHERE tpep_pickup_datetime IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS size FROM held
)
SELECT a.label AS file_a, b.label AS file_b, count(*) AS shared_trips,
       a.size AS trips_a, b.size AS trips_b
FROM sized a JOIN sized b ON a.trip IS NOT DISTINCT FROM b.trip AND a.label < b.label
GROUP BY ALL
