WITH layouts (file_name, header, width, quantity_no, money_no, time_no) AS (
    VALUES
        ('Users.csv', 'user id,signup_date,country', 3, NULL, NULL, 2),
        ('Products.csv', 'product id,category,price', 3, NULL, 3, NULL),
        ('Orders.csv', 'order id,user id,product id,quantity,total_amount', 5, 4, 5, NULL)
)
SELECT
    line_id, upload_date, file_name,
    CASE
        WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN 'bad_quoting'
        WHEN len(fields) < width THEN 'too_few_fields'
        WHEN len(fields) > width THEN 'too_many_fields'
        WHEN NOT regexp_full_match(fields[quantity_no], '[+-]?\d+')
            OR fields[quantity_no] IS NOT NULL AND TRY_CAST(fields[quantity_no] AS INTEGER) IS NULL
            OR NOT regexp_full_match(fields[money_no], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'bad_number'
        WHEN NOT regexp_full_match(fields[time_no], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            OR fields[time_no] IS NOT NULL AND try_strptime(fields[time_no], '%Y-%m-%d %H:%M:%S') IS NULL
            THEN 'bad_timestamp'
    END AS reason,
    line_text
FROM {{csv_records}}
JOIN layouts USING (file_name)
WHERE line_text <> header AND reason IS NOT NULL
