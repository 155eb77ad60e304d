WITH span AS (
    SELECT min(least(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE AS first_day,
           max(greatest(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE AS last_day
    FROM trips
), calendar AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS date_day FROM span
), totals AS (
    SELECT count(*) AS trips, count(trip_distance) AS distances,
           sum(trip_distance::DECIMAL(28, 2))::DOUBLE AS miles,
           count(DISTINCT (tpep_pickup_datetime::DATE, pulocationid)) AS grains
    FROM trips
)
SELECT 'fact_trip' AS table_name, trips AS row_count, trips AS distinct_keys,
       trips AS trip_count, distances AS distance_count, miles AS distance_sum
FROM totals
UNION ALL SELECT 'aggregate_trip_day_zone', grains, grains, trips, distances, miles FROM totals
UNION ALL SELECT 'dim_zone', count(*), count(DISTINCT locationid), NULL, NULL, NULL FROM zones
UNION ALL SELECT 'dim_date', count(*), count(*), NULL, NULL, NULL FROM calendar
