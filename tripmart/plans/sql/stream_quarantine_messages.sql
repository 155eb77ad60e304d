WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM trip_messages
), fields AS (
    SELECT *, json_extract_string(body, '$.event_id') AS event_id,
           json_extract_string(body, '$.tpep_pickup_datetime') AS pickup
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(body, '$.event_id') IS DISTINCT FROM 'VARCHAR' OR event_id = '' THEN 'bad_id'
        WHEN (strftime(try_cast(pickup AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = pickup) IS NOT TRUE
            THEN 'bad_pickup_time'
        WHEN json_type(body, '$.pulocationid') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR try_cast(body ->> '$.pulocationid' AS HUGEINT) > 9223372036854775807 THEN 'bad_zone'
        WHEN json_type(body, '$.trip_distance') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
            THEN 'bad_distance'
        END AS reason
    FROM fields
)
SELECT log_offset, received_at, payload, reason FROM judged WHERE reason IS NOT NULL
