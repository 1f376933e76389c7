SELECT strftime(received_at, '%Y/%m/%d') AS day_prefix, regexp_replace(json_text, '[\r\n]', ' ', 'g') AS json_line
FROM {{parsed_messages}}
WHERE json_text IS NOT NULL
