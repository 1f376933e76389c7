SELECT
    day_prefix || '/' || file_name AS lake_path,
    count(*) AS line_count,
    count(DISTINCT line_text) AS distinct_line_count,
    sum(length(line_text))::BIGINT AS char_count
FROM {{landed_lines}}
GROUP BY ALL
