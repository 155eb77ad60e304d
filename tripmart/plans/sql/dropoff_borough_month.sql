SELECT borough AS dropoff_borough,
       year(tpep_dropoff_datetime)::INT AS year, month(tpep_dropoff_datetime)::INT AS month,
       count(*) AS trip_count,
       round(sum(total_amount::DECIMAL(28, 2) * 100) / count(total_amount)) / 100
           AS avg_total_amount
FROM trips JOIN zones ON dolocationid = locationid
WHERE tpep_dropoff_datetime IS NOT NULL
GROUP BY ALL
ORDER BY year, month, trip_count DESC, dropoff_borough
