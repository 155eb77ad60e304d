SELECT folder, file_name,
       if(ends_with(file_name, '.parquet'), 'parquet', 'csv') AS file_format,
       CASE
           WHEN size_bytes IS NULL THEN 'missing'
           WHEN size_bytes = 0 THEN 'zero_bytes'
           WHEN CASE
               WHEN NOT ends_with(file_name, '.parquet') THEN EXISTS (FROM zones)
               WHEN folder = 'loaded' THEN file_name IN (SELECT source_file FROM trips)
               ELSE file_name IN (SELECT source_file FROM incoming_trips)
           END THEN 'ok'
           ELSE 'no_rows'
       END AS status
FROM source_files
