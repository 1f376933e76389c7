-- Every line of every top-level CSV file, once for each column of its header. Header lines have no cells.
WITH records AS (
    SELECT *, first(line_text) OVER in_file AS header, first(fields) OVER in_file AS names
    FROM {{csv_records}}
    WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
    WINDOW in_file AS (PARTITION BY upload_date, file_name ORDER BY line_id)
), numbered AS (
    SELECT *, generate_subscripts(names, 1)::INTEGER AS column_no FROM records
)
SELECT
    *,
    coalesce(names[column_no], '') AS column_name,
    CASE WHEN line_text <> header THEN fields[column_no] END AS cell
FROM numbered
