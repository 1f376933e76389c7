-- Complete orders joined to the complete users and products of their date, with each row's faults.
SELECT
    snapshot_date, order_id, user_id, product_id, quantity,
    TRY_CAST(o.total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount,
    CASE WHEN regexp_full_match(u.signup_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(u.signup_date, '%Y-%m-%d %H:%M:%S') END AS signup_date,
    country, category,
    TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS product_price,
    count(*) OVER (PARTITION BY snapshot_date, order_id) > 1 AS duplicate_key,
    greatest(length(order_id), length(user_id), length(product_id), length(country), length(category)) > 255
        AS text_too_long,
    greatest(abs(o.total_amount), abs(price)) >= 99999999.995 AS money_out_of_range
FROM (FROM order_snapshots WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(total_amount)) o
JOIN (FROM user_snapshots WHERE COLUMNS(*) IS NOT NULL) u USING (snapshot_date, user_id)
JOIN (FROM product_snapshots WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(price)) p
    USING (snapshot_date, product_id)
