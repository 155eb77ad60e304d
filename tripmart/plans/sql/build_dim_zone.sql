WITH records AS (
    SELECT regexp_extract(line_text,
                          '^([0-9]{1,18}|"[0-9]{1,18}")'
                              || repeat(',("(?:[^"]|"")*"|[^",]*)', 3) || '$',
                          ['id', 'borough', 'zone', 'service']) AS field
    FROM zone_csv_lines
    WHERE line_no > (SELECT min(line_no) FROM zone_csv_lines)
), unquoted AS (
    SELECT [nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')
            FOR text IN [field.id, field.borough, field.zone, field.service]] AS texts
    FROM records
    WHERE field.id <> ''
)
SELECT texts[1]::BIGINT AS zone_key, texts[2] AS borough, texts[3] AS zone, texts[4] AS service_zone
FROM unquoted
