WITH grains AS (
    SELECT count(DISTINCT source_file) AS files
    FROM trips
    GROUP BY tpep_pickup_datetime::DATE, pulocationid
)
SELECT 'rebuilt' AS aggregate_kind, count(*) AS row_count, count(*) AS distinct_grains,
       0::BIGINT AS duplicate_groups
FROM grains
UNION ALL
SELECT 'appended', ifnull(sum(files), 0)::BIGINT, count(*), count(*) FILTER (files > 1) FROM grains
