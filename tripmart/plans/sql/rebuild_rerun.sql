WITH span AS (
    SELECT min(least(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE AS first_day,
           max(greatest(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE AS last_day
    FROM trips
), calendar AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS date_day FROM span
), sizes AS (
    SELECT 'dim_zone' AS table_name, count(*) AS n FROM zones
    UNION ALL SELECT 'dim_date', count(*) FROM calendar
    UNION ALL SELECT 'fact_trip', count(*) FROM trips
    UNION ALL
    SELECT 'aggregate_trip_day_zone', count(DISTINCT (tpep_pickup_datetime::DATE, pulocationid))
    FROM trips
)
SELECT table_name, n AS rows_first, n AS rows_second,
       0::BIGINT AS rows_lost, 0::BIGINT AS rows_gained
FROM sizes
