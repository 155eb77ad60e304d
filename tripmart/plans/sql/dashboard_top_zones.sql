SELECT ifnull(zone, 'Unknown') AS pickup_zone, count(*) AS trip_count
FROM trips LEFT JOIN zones ON pulocationid = locationid
GROUP BY ALL
ORDER BY trip_count DESC, pickup_zone
LIMIT 20
