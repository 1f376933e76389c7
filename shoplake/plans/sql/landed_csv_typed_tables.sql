WITH typed AS (
    SELECT
        *,
        CASE WHEN inferred_type IN ('int', 'bigint', 'double') THEN TRY_CAST(cell AS DOUBLE) + 0 END AS number,
        CASE inferred_type
            WHEN 'int' THEN TRY_CAST(cell AS BIGINT)::VARCHAR
            WHEN 'bigint' THEN TRY_CAST(cell AS BIGINT)::VARCHAR
            WHEN 'double' THEN IF(number = 0, '0', number::VARCHAR)
            ELSE regexp_replace(cell, '[\r\n]', ' ', 'g')
        END AS stored
    FROM {{csv_cells}}
    JOIN {{csv_schema_inference}} USING (upload_date, file_name, column_no, column_name)
)
SELECT
    upload_date, file_name, column_no, column_name, inferred_type AS stored_type,
    count(*) FILTER (line_text <> header) AS row_count,
    null_count,
    count(DISTINCT stored) AS distinct_count,
    min(number) FILTER (NOT isnan(number)) AS min_number,
    max(number) FILTER (NOT isnan(number)) AS max_number
FROM typed
GROUP BY ALL
