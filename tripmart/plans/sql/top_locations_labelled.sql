SELECT pulocationid AS pickup_location_id, borough, zone, count(*) AS trip_count
FROM trips LEFT JOIN zones ON pulocationid = locationid
GROUP BY ALL
ORDER BY trip_count DESC, pickup_location_id, borough, zone
LIMIT 20
