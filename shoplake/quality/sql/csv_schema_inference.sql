SELECT
    upload_date, file_name, column_no, column_name,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) AND count(TRY_CAST(cell AS INTEGER)) = count(cell)
            THEN 'int'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) AND count(TRY_CAST(cell AS BIGINT)) = count(cell)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')) THEN 'double'
        WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'))
            AND count(try_strptime(cell, '%Y-%m-%d %H:%M:%S')) = count(cell) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (line_text <> header AND cell IS NULL) AS null_count
FROM {{csv_cells}}
GROUP BY upload_date, file_name, column_no, column_name
