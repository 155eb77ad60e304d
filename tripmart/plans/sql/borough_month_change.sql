WITH months AS (
    SELECT ifnull(borough, 'Unknown') AS borough,
           date_trunc('month', tpep_pickup_datetime)::DATE AS month_start,
           count(*) AS trip_count,
           sum(trip_distance::DECIMAL(28, 2) * 100) / (count(trip_distance) * 100) AS avg_distance
    FROM trips LEFT JOIN zones ON pulocationid = locationid
    WHERE tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT own.borough, own.month_start, own.trip_count,
       own.trip_count / sum(own.trip_count) OVER (PARTITION BY own.month_start) AS month_share,
       own.avg_distance,
       ifnull(previous.trip_count, 0) AS previous_trips,
       previous.avg_distance AS previous_avg_distance,
       own.trip_count / previous.trip_count AS trip_ratio
FROM months own
LEFT JOIN months previous
    ON previous.borough = own.borough AND previous.month_start + INTERVAL 1 MONTH = own.month_start
