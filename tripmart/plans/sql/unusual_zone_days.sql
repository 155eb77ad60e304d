WITH counts AS (
    SELECT pulocationid AS pickup_zone_key, tpep_pickup_datetime::DATE AS pickup_date, count(*) AS n
    FROM trips
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT list(DISTINCT pickup_zone_key) AS ids,
           min(pickup_date) + unnest(range(max(pickup_date) - min(pickup_date) + 1))::INT
               AS pickup_date
    FROM counts
), grid AS (
    SELECT unnest(ids) AS pickup_zone_key, pickup_date FROM days
), compared AS (
    SELECT pickup_zone_key, pickup_date, ifnull(n, 0) AS trip_count,
           ifnull(sum(n) OVER (PARTITION BY pickup_zone_key, isodow(pickup_date)
                               ORDER BY pickup_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
                  0) / 4 AS expected_trips
    FROM grid LEFT JOIN counts USING (pickup_zone_key, pickup_date)
)
SELECT *, CASE WHEN trip_count >= 2 * expected_trips + 3 THEN 'surge'
               WHEN expected_trips >= 2 * trip_count + 3 THEN 'drop' END AS direction
FROM compared
WHERE direction IS NOT NULL
