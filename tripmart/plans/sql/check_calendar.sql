WITH span AS (
    SELECT min(least(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE AS first_day,
           max(greatest(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE AS last_day
    FROM trips
), calendar AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS date_day FROM span
), used AS (
    SELECT 'trips' AS origin, unnest([tpep_pickup_datetime, tpep_dropoff_datetime])::DATE AS day
    FROM trips
    UNION
    SELECT 'incoming_trips', unnest([tpep_pickup_datetime, tpep_dropoff_datetime])::DATE
    FROM incoming_trips
)
SELECT checked_table,
       (SELECT count(*) FROM calendar) AS day_count,
       (SELECT count(DISTINCT date_day) FROM calendar) AS distinct_keys,
       first_day, last_day,
       (SELECT count(day) FROM used ANTI JOIN calendar ON day = date_day
        WHERE origin = checked_table) AS uncovered_days,
       (SELECT count(*) FROM calendar
        WHERE NOT EXISTS (FROM used WHERE day = date_day AND origin = checked_table)) AS unused_days
FROM (SELECT unnest(['trips', 'incoming_trips']) AS checked_table, * FROM span)
