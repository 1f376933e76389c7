WITH versioned AS (
    SELECT *, IF(received_at < date_trunc('hour', max(received_at) OVER ()), 1, 2) AS job_version
    FROM {{parsed_messages}}
), kept AS (
    SELECT *, IF(job_version = 2, json_object, NULL) AS wide FROM versioned WHERE json_object IS NOT NULL
)
SELECT
    message_id, job_version,
    IF(json_type(json_object, '$.eventid') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), eventid, NULL) AS eventid,
    IF(json_type(json_object, '$.userid') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), userid, NULL) AS userid,
    IF(json_type(json_object, '$.url') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), url, NULL) AS url,
    event_timestamp,
    IF(json_type(json_object, '$.action') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), action, NULL) AS action,
    IF(json_type(wide, '$.schema_version') LIKE '%BIGINT', TRY_CAST(wide ->> '$.schema_version' AS INT), NULL)
        AS schema_version,
    IF(json_type(wide, '$.device.kind') = 'VARCHAR', wide ->> '$.device.kind', NULL) AS device_kind,
    CASE WHEN json_type(wide, '$.tags') = 'ARRAY' AND list_has_all(['VARCHAR'], json_type(wide, '$.tags[*]'))
        THEN coalesce(array_to_string(wide ->> '$.tags[*]', ','), '') END AS tags,
    IF(json_type(wide, '$.consent') = 'BOOLEAN', TRY_CAST(wide ->> '$.consent' AS BOOLEAN), NULL) AS consent,
    IF(json_type(wide, '$.scroll') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), TRY_CAST(wide ->> '$.scroll' AS DOUBLE), NULL)
        AS scroll
FROM kept
