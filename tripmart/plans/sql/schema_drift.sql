WITH entries AS (
    SELECT folder, file_name, unnest(file_schema, recursive := true),
           generate_subscripts(file_schema, 1) AS place
    FROM source_files
), declared AS (
    SELECT folder, file_name,
           translate(column_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS column_name,
           arg_min(data_type, place) AS data_type
    FROM entries
    WHERE column_name IS NOT NULL AND data_type IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT delivery.file_name, column_name, data_type AS baseline_type
    FROM source_files delivery
    JOIN declared ON declared.folder = 'loaded' AND declared.file_name = (
        SELECT max(file_name) FROM source_files
        WHERE folder = 'loaded' AND file_schema IS NOT NULL AND ends_with(file_name, '.parquet')
    )
    WHERE delivery.folder = 'incoming' AND file_schema IS NOT NULL
), found AS (
    SELECT file_name, column_name, data_type AS file_type FROM declared WHERE folder = 'incoming'
)
SELECT file_name, column_name,
       CASE WHEN baseline_type IS NULL THEN 'added' WHEN file_type IS NULL THEN 'missing'
            ELSE 'retyped' END AS drift,
       baseline_type, file_type
FROM expected FULL JOIN found USING (file_name, column_name)
WHERE baseline_type IS DISTINCT FROM file_type
