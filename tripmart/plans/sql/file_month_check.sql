WITH files AS (
    SELECT 'loaded' AS folder, * FROM trips
    UNION ALL
    SELECT 'incoming', * FROM incoming_trips
), months AS (
    SELECT folder, source_file, date_trunc('month', tpep_pickup_datetime)::DATE AS pickup_month,
           (nullif(regexp_extract(source_file, '[0-9]{4}-(0[1-9]|1[0-2])'), '') || '-01')::DATE
               AS named_month,
           count(*) AS trip_count
    FROM files
    GROUP BY ALL
)
SELECT folder, source_file, pickup_month,
       date_diff('month', named_month, pickup_month)::INT AS months_off, trip_count,
       trip_count / sum(trip_count) OVER (PARTITION BY folder, source_file) AS file_share
FROM months
