-- The non-empty export lines with their unquoted fields; an empty field is null.
SELECT
    *,
    list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda field: nullif(
            CASE WHEN starts_with(field, '"')
                THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                ELSE field END,
            ''
        )
    ) AS fields
FROM export_lines
WHERE line_text <> ''
