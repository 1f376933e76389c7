-- The order fact of the last upload day's CSV files.
WITH records AS (
    FROM {{csv_records}} WHERE upload_date = (SELECT max(upload_date) FROM export_lines)
), users AS (
    SELECT fields[1] AS user_id, fields[2] AS signup_text, fields[3] AS country
    FROM records
    WHERE file_name = 'Users.csv' AND line_text <> 'user id,signup_date,country'
), products AS (
    SELECT fields[1] AS product_id, fields[2] AS category, fields[3] AS price
    FROM records
    WHERE file_name = 'Products.csv' AND isfinite(TRY_CAST(fields[3] AS DOUBLE))
), placed AS (
    SELECT
        fields[1] AS order_id, fields[2] AS user_id, fields[3] AS product_id,
        TRY_CAST(fields[4] AS INTEGER) AS quantity, fields[5] AS amount
    FROM records
    WHERE file_name = 'Orders.csv'
        AND regexp_full_match(fields[4], '[+-]?\d+') AND isfinite(TRY_CAST(fields[5] AS DOUBLE))
)
SELECT
    order_id, user_id, product_id, quantity,
    TRY_CAST(amount AS DECIMAL(10, 2)) AS total_amount,
    try_strptime(signup_text, '%Y-%m-%d %H:%M:%S') AS signup_date,
    country, category,
    TRY_CAST(price AS DECIMAL(10, 2)) AS product_price
FROM (FROM placed WHERE COLUMNS(*) IS NOT NULL)
JOIN (FROM users WHERE COLUMNS(*) IS NOT NULL) USING (user_id)
JOIN (FROM products WHERE COLUMNS(*) IS NOT NULL) USING (product_id)
QUALIFY count(*) OVER (PARTITION BY order_id) = 1
    AND total_amount IS NOT NULL AND product_price IS NOT NULL
    AND greatest(length(order_id), length(user_id), length(product_id), length(country), length(category)) <= 255
