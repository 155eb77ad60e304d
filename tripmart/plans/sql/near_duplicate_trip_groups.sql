WITH RECURSIVE numbered AS (
    SELECT row_number() OVER (ORDER BY source_file, source_row) AS id, * FROM trips
), links AS (
    SELECT a.id, b.id AS other
    FROM numbered a JOIN numbered b USING (pulocationid, dolocationid, trip_distance, total_amount)
    WHERE a.id <> b.id
      AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 60000000
      AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 60000000
), connected AS (
    SELECT id, other FROM links
    UNION
    SELECT connected.id, links.other FROM connected JOIN links ON connected.other = links.id
), members AS (
    SELECT id, min(other) AS first_id, count(*) AS group_size FROM connected GROUP BY id
)
SELECT own.source_file, own.source_row,
       head.source_file AS group_file, head.source_row AS group_row, group_size
FROM members JOIN numbered own USING (id) JOIN numbered head ON head.id = first_id
