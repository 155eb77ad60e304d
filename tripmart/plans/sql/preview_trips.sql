SELECT * FROM trips ORDER BY source_file, source_row LIMIT 10
