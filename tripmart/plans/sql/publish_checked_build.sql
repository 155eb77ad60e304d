WITH candidates AS (
    SELECT downloaded_at, count(*) AS zone_rows, count(*) - count(DISTINCT locationid) AS bad_keys,
           list(locationid) AS ids
    FROM zone_downloads
    GROUP BY ALL
)
SELECT downloaded_at, bad_keys,
       (SELECT count(*) FROM trips
        WHERE (list_contains(ids, pulocationid) AND list_contains(ids, dolocationid)) IS NOT TRUE
       ) AS unmatched_trips,
       bad_keys = 0 AS published,
       max(downloaded_at) FILTER (bad_keys = 0) OVER so_far AS live_download,
       arg_max(zone_rows, downloaded_at) FILTER (bad_keys = 0) OVER so_far AS live_zone_rows
FROM candidates
WINDOW so_far AS (ORDER BY downloaded_at)
