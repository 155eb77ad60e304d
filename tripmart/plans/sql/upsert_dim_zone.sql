WITH editions AS (
    SELECT * FROM zone_downloads
    WHERE locationid IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY downloaded_at, locationid)
)
SELECT locationid AS zone_key, borough, zone, service_zone,
       min(downloaded_at) OVER (PARTITION BY locationid) AS first_seen,
       downloaded_at AS last_seen,
       downloaded_at = (SELECT max(downloaded_at) FROM zone_downloads) AS in_latest
FROM editions
QUALIFY downloaded_at = max(downloaded_at) OVER (PARTITION BY locationid)
