WITH records AS (
    SELECT DISTINCT true AS from_feed, * FROM trip_events
    UNION ALL BY NAME
    SELECT false AS from_feed, * FROM trips
), copies AS (
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           passenger_count, trip_distance, fare_amount, total_amount,
           count(*) FILTER (from_feed) AS in_feed, count(*) FILTER (NOT from_feed) AS in_files
    FROM records
    GROUP BY ALL
)
SELECT tpep_pickup_datetime::DATE AS pickup_date,
       sum(least(in_feed, in_files))::BIGINT AS matched,
       sum(greatest(in_feed - in_files, 0))::BIGINT AS only_in_feed,
       sum(greatest(in_files - in_feed, 0))::BIGINT AS only_in_files
FROM copies
GROUP BY ALL
