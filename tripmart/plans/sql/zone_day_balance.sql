WITH moves AS (
    SELECT pulocationid AS zone_key, tpep_pickup_datetime::DATE AS date_day, -1 AS cabs FROM trips
    UNION ALL
    SELECT dolocationid, tpep_dropoff_datetime::DATE, 1 FROM trips
)
SELECT zone_key, date_day,
       count(*) FILTER (cabs < 0) AS pickups, count(*) FILTER (cabs > 0) AS dropoffs,
       sum(cabs)::BIGINT AS net_inflow,
       (sum(sum(cabs)) OVER (PARTITION BY zone_key ORDER BY date_day))::BIGINT AS running_net
FROM moves
WHERE zone_key IS NOT NULL AND date_day IS NOT NULL
GROUP BY zone_key, date_day
