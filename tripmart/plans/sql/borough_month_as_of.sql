WITH editions AS (
    SELECT * FROM zone_downloads
    WHERE locationid IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY downloaded_at, locationid)
), dated AS (
    SELECT *, pulocationid AS locationid, coalesce(
        (SELECT max(downloaded_at) FROM zone_downloads WHERE downloaded_at <= tpep_pickup_datetime),
        (SELECT min(downloaded_at) FROM zone_downloads)
    ) AS downloaded_at
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
)
SELECT date_trunc('month', tpep_pickup_datetime)::DATE AS month_start,
       ifnull(borough, 'Unknown') AS borough,
       count(*) AS trip_count,
       sum(trip_distance::DECIMAL(28, 2) * 100) / (count(trip_distance) * 100) AS avg_distance
FROM dated LEFT JOIN editions USING (downloaded_at, locationid)
GROUP BY ALL
