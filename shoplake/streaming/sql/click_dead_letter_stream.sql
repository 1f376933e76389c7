SELECT
    message_id,
    received_at,
    CASE
        WHEN payload IS NULL OR octet_length(payload) = 0 THEN 'no_payload'
        WHEN json_object IS NULL THEN 'not_json_object'
        WHEN timestamp_text IS NULL THEN 'no_timestamp'
        WHEN event_timestamp IS NULL THEN 'bad_timestamp'
        WHEN url IS NULL THEN 'no_url'
        WHEN length(url) > 255 THEN 'url_too_long'
    END AS reason,
    coalesce(octet_length(payload), 0)::INTEGER AS payload_bytes
FROM {{parsed_messages}}
WHERE reason IS NOT NULL
