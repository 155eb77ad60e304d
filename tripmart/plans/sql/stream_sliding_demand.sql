WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime)
                  - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM trip_events)
    WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
)
SELECT window_start, pulocationid AS pickup_zone_key,
       count(*) AS trip_count, sum(passenger_count)::BIGINT AS passengers
FROM windowed
GROUP BY ALL
