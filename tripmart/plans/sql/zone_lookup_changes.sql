WITH editions AS (
    SELECT * FROM zone_downloads
    WHERE locationid IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY downloaded_at, locationid)
), steps AS (
    SELECT downloaded_at AS earlier, lead(downloaded_at) OVER (ORDER BY downloaded_at) AS later
    FROM (SELECT DISTINCT downloaded_at FROM zone_downloads)
    QUALIFY later IS NOT NULL
), was AS (
    SELECT later, editions.* FROM steps JOIN editions ON downloaded_at = earlier
), became AS (
    SELECT later, editions.* FROM steps JOIN editions ON downloaded_at = later
), changes AS (
    SELECT later AS downloaded_at, locationid AS zone_key,
           CASE WHEN was.line_no IS NULL THEN 'added' WHEN became.line_no IS NULL THEN 'removed'
                ELSE 'relabelled' END AS change_kind,
           was.borough AS old_borough, was.zone AS old_zone, was.service_zone AS old_service_zone,
           became.borough AS new_borough, became.zone AS new_zone,
           became.service_zone AS new_service_zone
    FROM was FULL JOIN became USING (later, locationid)
)
SELECT *,
       (SELECT count(*) FROM trips WHERE zone_key IN (pulocationid, dolocationid)) AS trips_affected
FROM changes
WHERE change_kind <> 'relabelled' OR old_borough IS DISTINCT FROM new_borough
   OR old_zone IS DISTINCT FROM new_zone OR old_service_zone IS DISTINCT FROM new_service_zone
