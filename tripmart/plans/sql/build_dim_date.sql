WITH span AS (
    SELECT min(least(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE AS first_day,
           max(greatest(tpep_pickup_datetime, tpep_dropoff_datetime))::DATE AS last_day
    FROM trips
), calendar AS (
    SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS date_day FROM span
)
SELECT strftime(date_day, '%Y%m%d')::INT AS date_key, date_day,
       year(date_day)::INT AS year, month(date_day)::INT AS month, day(date_day)::INT AS day,
       strftime(date_day, '%A') AS weekday
FROM calendar
