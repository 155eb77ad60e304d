WITH pickups AS (
    SELECT count(*) AS checked_rows,
           count(*) FILTER (NOT EXISTS (FROM zones WHERE locationid = pulocationid)) AS orphan_rows,
           count(*) - count(pulocationid) AS null_key_rows
    FROM trips
)
SELECT unnest(['raw_pickup_zone', 'pickup_zone']) AS relation, * FROM pickups
UNION ALL
SELECT 'dropoff_zone', count(*),
       count(*) FILTER (NOT EXISTS (FROM zones WHERE locationid = dolocationid)),
       count(*) - count(dolocationid)
FROM trips
UNION ALL
SELECT 'pickup_date', count(*), count(*) - count(tpep_pickup_datetime) AS untimed, untimed
FROM trips
UNION ALL
SELECT 'dropoff_date', count(*), count(*) - count(tpep_dropoff_datetime) AS untimed, untimed
FROM trips
