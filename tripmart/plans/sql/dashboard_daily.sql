SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count
FROM trips LEFT JOIN zones ON pulocationid = locationid
WHERE tpep_pickup_datetime IS NOT NULL
GROUP BY ALL
ORDER BY pickup_date
