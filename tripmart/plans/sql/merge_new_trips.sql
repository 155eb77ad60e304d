WITH files AS (
    SELECT 'loaded' AS folder, * FROM trips
    UNION ALL
    SELECT 'incoming', * FROM incoming_trips
), identified AS (
    SELECT folder, source_file, source_row,
           struct_pack(tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                       passenger_count, trip_distance, fare_amount, total_amount) AS trip
    FROM files
), judged AS (
    SELECT source_file,
           bool_or(folder = 'loaded') OVER (PARTITION BY trip) AS is_stored,
           row_number() OVER (PARTITION BY trip ORDER BY source_file, source_row) AS turn
    FROM identified
    QUALIFY folder = 'incoming'
)
SELECT source_file, count(*) AS offered,
       count(*) FILTER (is_stored) AS already_stored,
       count(*) FILTER (NOT is_stored AND turn = 1) AS inserted,
       count(*) FILTER (NOT is_stored AND turn > 1) AS repeated_in_batch
FROM judged
GROUP BY ALL
