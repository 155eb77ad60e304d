WITH newer AS (
    SELECT * FROM incoming_trips
    UNION ALL
    SELECT * FROM trips WHERE source_file NOT IN (SELECT source_file FROM incoming_trips)
), sides AS (
    SELECT unnest(['as_built', 'after_load']) AS fact_state, false AS is_fact, * FROM trips
    UNION ALL SELECT 'as_built', true, * FROM trips
    UNION ALL SELECT 'after_load', true, * FROM newer
), totals AS (
    SELECT fact_state, year(tpep_pickup_datetime)::INT AS year,
           month(tpep_pickup_datetime)::INT AS month, borough AS pickup_borough, is_fact,
           struct_pack(n := count(*), distances := count(trip_distance),
                       miles := sum(trip_distance::DECIMAL(28, 2))::DOUBLE) AS figures
    FROM sides LEFT JOIN zones ON pulocationid = locationid
    GROUP BY ALL
), paired AS (
    SELECT * EXCLUDE (is_fact, figures),
           any_value(figures) FILTER (NOT is_fact) AS built,
           any_value(figures) FILTER (is_fact) AS fact
    FROM totals
    GROUP BY ALL
)
SELECT * EXCLUDE (built, fact), built.n AS aggregate_trip_count, fact.n AS fact_trip_count,
       built.distances AS aggregate_distance_count, fact.distances AS fact_distance_count,
       built.miles AS aggregate_distance_sum, fact.miles AS fact_distance_sum,
       built IS NOT DISTINCT FROM fact AS passed
FROM paired
ORDER BY fact_state, year, month, pickup_borough
