WITH newer AS (
    SELECT * FROM incoming_trips
    UNION ALL
    SELECT * FROM trips WHERE source_file NOT IN (SELECT source_file FROM incoming_trips)
), visible AS (
    SELECT 1 AS run_no, * FROM trips
    UNION ALL SELECT 2, * FROM trips
    UNION ALL SELECT 3, * FROM newer
), sizes AS (
    SELECT run_no,
           (SELECT count(*) FROM zones) AS dim_zone,
           coalesce(max(greatest(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE
                    - min(least(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE + 1,
                    0) AS dim_date,
           count(source_file) AS fact_trip,
           count(DISTINCT (tpep_pickup_datetime::DATE, pulocationid))
               FILTER (source_file IS NOT NULL) AS aggregate_trip_day_zone
    FROM (VALUES (1), (2), (3)) runs (run_no) LEFT JOIN visible USING (run_no)
    GROUP BY run_no
)
UNPIVOT sizes ON COLUMNS(* EXCLUDE run_no) INTO NAME table_name VALUE row_count
