WITH extended AS (
    SELECT true AS is_old, * FROM trips
    UNION ALL
    SELECT false, * FROM incoming_trips WHERE source_file NOT IN (SELECT source_file FROM trips)
), totals AS (
    SELECT count(*) AS trip_count, sum(trip_distance::DECIMAL(28, 2))::DOUBLE AS distance_sum
    FROM extended
), calendar AS (
    SELECT ifnull(max(day) FILTER (is_old) - min(day) FILTER (is_old) + 1, 0) AS old_days,
           ifnull(max(day) - min(day) + 1, 0) AS days
    FROM (SELECT is_old, unnest([tpep_pickup_datetime, tpep_dropoff_datetime])::DATE AS day
          FROM extended)
), grains AS (
    SELECT count(*) FILTER (had_trips), count(*), count(*) FILTER (gained_none)
    FROM (SELECT bool_or(is_old) AS had_trips, bool_and(is_old) AS gained_none
          FROM extended GROUP BY tpep_pickup_datetime::DATE, pulocationid)
)
SELECT 'dim_zone' AS table_name, count(*) AS rows_before, count(*) AS rows_after,
       count(*) AS rows_unchanged, NULL::BIGINT AS trip_count, NULL::DOUBLE AS distance_sum
FROM zones
UNION ALL
SELECT 'dim_date', old_days, days, old_days, NULL, NULL FROM calendar
UNION ALL
SELECT 'fact_trip', old_rows, trip_count, old_rows, totals.*
FROM totals, (SELECT count(*) AS old_rows FROM trips)
UNION ALL
SELECT 'aggregate_trip_day_zone', grains.*, totals.* FROM grains, totals
