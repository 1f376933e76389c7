SELECT
    strftime(upload_date, '%Y/%m/%d') AS day_prefix,
    file_name,
    regexp_replace(line_text, '[\r\n]', ' ', 'g') AS line_text
FROM export_lines
WHERE ends_with(file_name, '.csv') AND NOT contains(file_name, '/')
