WITH files AS (
    SELECT 'loaded' AS folder, * FROM trips
    UNION ALL
    SELECT 'incoming', * FROM incoming_trips
), identified AS (
    SELECT folder, source_file, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
           nullif(regexp_extract(source_file, '[0-9]{4}-(0[1-9]|1[0-2])'), '') AS file_month,
           struct_pack(tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
                       passenger_count, trip_distance, fare_amount, total_amount) AS trip
    FROM files
), counted AS (
    SELECT source_file, file_month, count(*) AS row_count,
           count(*) FILTER ((pickup_month = file_month) IS NOT TRUE) AS rows_outside,
           count(*) FILTER (EXISTS (
               FROM identified other
               WHERE other.folder = 'loaded' AND other.source_file <> own.source_file
                 AND other.trip IS NOT DISTINCT FROM own.trip
           )) AS rows_overlapping
    FROM identified own
    WHERE folder = 'incoming'
    GROUP BY ALL
), intact AS (
    SELECT file_name AS source_file, count(DISTINCT lower(column_name)) AS core_columns
    FROM (SELECT file_name, folder, unnest(file_schema, recursive := true) FROM source_files)
    WHERE folder = 'incoming' AND data_type = CASE
        WHEN lower(column_name) IN ('tpep_pickup_datetime', 'tpep_dropoff_datetime')
            THEN 'timestamp_ntz'
        WHEN lower(column_name) IN ('pulocationid', 'dolocationid', 'passenger_count') THEN 'bigint'
        WHEN lower(column_name) IN ('trip_distance', 'fare_amount', 'total_amount') THEN 'double'
    END
    GROUP BY ALL
)
SELECT counted.*, (8 - ifnull(core_columns, 0))::INT AS bad_columns,
       bad_columns = 0 AND rows_outside * 10 <= row_count AND rows_overlapping * 10 <= row_count
           AS admitted
FROM counted LEFT JOIN intact USING (source_file)
