WITH fields AS (
    SELECT message_id, received_at, field.key AS field_name, arg_max(field.type, field.id) AS kind
    FROM {{parsed_messages}} messages, json_each(messages.json_object) field
    GROUP BY ALL
)
SELECT
    date_trunc('hour', received_at) AS received_hour,
    field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS message_count,
    min(received_at) AS first_received,
    field_name IN ('eventid', 'userid', 'url', 'timestamp', 'action') AS is_declared
FROM fields
GROUP BY ALL
