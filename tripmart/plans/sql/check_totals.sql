WITH newer AS (
    SELECT * FROM incoming_trips
    UNION ALL
    SELECT * FROM trips WHERE source_file NOT IN (SELECT source_file FROM incoming_trips)
), totals AS (
    SELECT 'as_built' AS fact_state, count(*) AS n, count(trip_distance) AS distances,
           sum(trip_distance::DECIMAL(28, 2))::DOUBLE AS miles
    FROM trips
    UNION ALL
    SELECT 'after_load', count(*), count(trip_distance), sum(trip_distance::DECIMAL(28, 2))::DOUBLE
    FROM newer
)
SELECT fact.fact_state, fact.n AS fact_trip_count, built.n AS aggregate_trip_count,
       fact.distances AS fact_distance_count, built.distances AS aggregate_distance_count,
       fact.miles AS fact_distance_sum, built.miles AS aggregate_distance_sum,
       (fact.n, fact.distances, fact.miles)
           IS NOT DISTINCT FROM (built.n, built.distances, built.miles) AS passed
FROM totals fact JOIN totals built ON built.fact_state = 'as_built'
