WITH months AS (
    SELECT ifnull(zone, 'Unknown') AS pickup_zone,
           date_trunc('month', tpep_pickup_datetime)::DATE AS month_start,
           count(*) AS trip_count,
           sum(trip_distance::DECIMAL(28, 2) * 100) / (count(trip_distance) * 100) AS avg_distance
    FROM trips LEFT JOIN zones ON pulocationid = locationid
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY trip_count DESC, pickup_zone)
                  ::INT AS zone_rank
    FROM months
)
SELECT own.month_start, own.pickup_zone, own.zone_rank, own.trip_count, own.avg_distance,
       previous.zone_rank AS previous_rank
FROM ranked own
LEFT JOIN ranked previous ON previous.pickup_zone = own.pickup_zone
    AND previous.month_start + INTERVAL 1 MONTH = own.month_start
WHERE own.zone_rank <= 20
