SELECT count(*) AS trip_rows,
       min(tpep_pickup_datetime) AS first_pickup,
       max(tpep_pickup_datetime) AS last_pickup,
       count(DISTINCT pulocationid) AS pickup_locations,
       (SELECT count(*) FROM zones) AS zone_rows,
       (SELECT count(*) FROM trips ANTI JOIN zones ON pulocationid = locationid)
           AS unmatched_pickups,
       (SELECT count(*) FROM trips LEFT JOIN zones ON pulocationid = locationid)
           AS rows_after_lookup
FROM trips
