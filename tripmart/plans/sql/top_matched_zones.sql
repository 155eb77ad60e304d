SELECT borough, zone, count(*) AS trip_count
FROM trips JOIN zones ON pulocationid = locationid
GROUP BY ALL
ORDER BY trip_count DESC, borough, zone
LIMIT 20
