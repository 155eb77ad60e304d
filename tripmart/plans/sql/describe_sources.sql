SELECT table_name, ordinal_position::INT AS column_position, column_name,
       CASE data_type
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'INTEGER' THEN 'int'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(data_type)
       END AS data_type
FROM information_schema.columns
WHERE table_name IN ('trips', 'zones')
