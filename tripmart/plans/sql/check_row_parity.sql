WITH newer AS (
    SELECT * FROM incoming_trips
    UNION ALL
    SELECT * FROM trips WHERE source_file NOT IN (SELECT source_file FROM incoming_trips)
), sides AS (
    SELECT source_file, true AS is_raw FROM newer UNION ALL SELECT source_file, false FROM trips
)
SELECT source_file, count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (NOT is_raw) AS fact_rows,
       raw_rows = fact_rows AS counts_match
FROM sides
GROUP BY ROLLUP (source_file)
