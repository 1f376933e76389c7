-- Every message with its text if that is JSON, and with the click fields if it is an object.
WITH decoded AS (
    SELECT *, CASE WHEN json_valid(try(decode(payload))) THEN try(decode(payload)) END AS json_text
    FROM click_messages
), objects AS (
    SELECT *, CASE WHEN json_type(json_text) = 'OBJECT' THEN json_text END AS json_object FROM decoded
), stamped AS (
    SELECT *, json_extract_string(json_object, '$.timestamp') AS timestamp_text FROM objects
)
SELECT
    *,
    json_extract_string(json_object, '$.eventid') AS eventid,
    json_extract_string(json_object, '$.userid') AS userid,
    json_extract_string(json_object, '$.url') AS url,
    CASE
        WHEN json_type(json_object, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try(make_timestamp(timestamp_text::BIGINT * 1000000))
        WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN make_timestamp(epoch_us(TRY_CAST(timestamp_text AS TIMESTAMPTZ)))
        WHEN regexp_full_match(timestamp_text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN TRY_CAST(timestamp_text AS TIMESTAMP)
    END AS event_timestamp,
    json_extract_string(json_object, '$.action') AS action
FROM stamped
