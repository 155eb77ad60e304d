WITH newest AS (
    SELECT * FROM zone_downloads
    WHERE downloaded_at = (SELECT max(downloaded_at) FROM zone_downloads)
), labelled AS (
    SELECT true AS is_old, trips.*, borough FROM trips LEFT JOIN zones ON pulocationid = locationid
    UNION ALL
    SELECT false, trips.*, borough FROM trips LEFT JOIN newest ON pulocationid = locationid
), compared AS (
    SELECT year(tpep_pickup_datetime)::INT AS year, month(tpep_pickup_datetime)::INT AS month,
           borough AS pickup_borough,
           count(*) FILTER (is_old) AS old_trips,
           count(*) FILTER (NOT is_old) AS new_trips,
           (sum(trip_distance::DECIMAL(28, 2)) FILTER (is_old))::DOUBLE AS old_distance,
           (sum(trip_distance::DECIMAL(28, 2)) FILTER (NOT is_old))::DOUBLE AS new_distance
    FROM labelled
    GROUP BY ALL
)
SELECT *, old_trips = new_trips AND old_distance IS NOT DISTINCT FROM new_distance AS reproduced
FROM compared
