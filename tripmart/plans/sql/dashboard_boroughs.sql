SELECT ifnull(borough, 'Unknown') AS borough, count(*) AS trip_count
FROM trips LEFT JOIN zones ON pulocationid = locationid
GROUP BY ALL
ORDER BY trip_count DESC, 1
