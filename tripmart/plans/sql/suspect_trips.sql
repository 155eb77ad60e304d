WITH judged AS (
    SELECT source_file, source_row,
           tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL AS missing_time,
           (tpep_dropoff_datetime <= tpep_pickup_datetime
            OR tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 24 HOUR) IS TRUE
               AS odd_duration,
           NOT EXISTS (FROM zones WHERE locationid = pulocationid)
               OR NOT EXISTS (FROM zones WHERE locationid = dolocationid) AS unknown_zone,
           trip_distance IS NULL OR trip_distance <= 0 OR trip_distance > 100 AS odd_distance,
           (fare_amount BETWEEN 0 AND 1000 AND total_amount BETWEEN 0 AND 1000) IS NOT TRUE
               AS odd_amount
    FROM trips
)
SELECT * FROM judged
WHERE missing_time OR odd_duration OR unknown_zone OR odd_distance OR odd_amount
