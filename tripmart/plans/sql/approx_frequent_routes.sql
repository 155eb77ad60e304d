SELECT pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       count(*) AS approx_trips, (sum(count(*)) OVER ())::BIGINT AS routed_trips
FROM trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
QUALIFY approx_trips * 500 >= routed_trips
