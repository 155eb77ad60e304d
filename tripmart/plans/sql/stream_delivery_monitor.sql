WITH deliveries AS (
    SELECT *, (epoch_us(sent_at) - epoch_us(tpep_pickup_datetime)) / 1e6 AS delay FROM trip_events
)
SELECT sent_at::DATE AS sent_date,
       CASE WHEN delay IS NULL THEN 'no_time' WHEN delay < 0 THEN 'early'
            WHEN delay <= 3600 THEN 'hour' WHEN delay <= 24 * 3600 THEN 'day'
            WHEN delay <= 168 * 3600 THEN 'week' ELSE 'later' END AS delay_class,
       count(*) AS deliveries, count(DISTINCT event_id) AS event_count,
       max(delay) AS max_delay_seconds
FROM deliveries
GROUP BY ALL
