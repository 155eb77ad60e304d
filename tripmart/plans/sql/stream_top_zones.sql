SELECT tpep_pickup_datetime::DATE AS pickup_date, pulocationid AS pickup_zone_key,
       row_number() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC, pulocationid)::INT
           AS zone_rank,
       count(*) AS trip_count
FROM (SELECT DISTINCT * FROM trip_events)
WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
GROUP BY pickup_date, pulocationid
QUALIFY zone_rank <= 20
