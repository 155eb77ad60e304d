SELECT ifnull(origin.borough, 'Unknown') AS pickup_borough,
       ifnull(goal.borough, 'Unknown') AS dropoff_borough,
       count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS origin_share,
       sum(trip_distance::DECIMAL(28, 2) * 100) / (count(trip_distance) * 100) AS avg_distance,
       sum(total_amount::DECIMAL(28, 2))::DOUBLE AS total_sum
FROM trips
LEFT JOIN zones origin ON pulocationid = origin.locationid
LEFT JOIN zones goal ON dolocationid = goal.locationid
GROUP BY pickup_borough, dropoff_borough
