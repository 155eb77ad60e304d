WITH rides AS (
    SELECT tpep_pickup_datetime AS starts, tpep_dropoff_datetime AS ends,
           unnest(list_distinct([starts::DATE, (ends - INTERVAL 1 MICROSECOND)::DATE])) AS date_day
    FROM trips
    WHERE ends > starts AND ends <= starts + INTERVAL 24 HOUR
), instants AS (
    SELECT DISTINCT date_day, greatest(starts, date_day::TIMESTAMP) AS instant FROM rides
), levels AS (
    SELECT date_day, instant, count(*) AS trips_touching,
           count(*) FILTER (starts <= instant AND instant < ends) AS under_way
    FROM instants JOIN rides USING (date_day)
    GROUP BY ALL
)
SELECT date_day, under_way AS peak_trips, instant AS peak_at, trips_touching
FROM levels
QUALIFY row_number() OVER (PARTITION BY date_day ORDER BY under_way DESC, instant) = 1
