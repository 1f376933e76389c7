WITH per_key AS (
    SELECT
        'users' AS table_name, snapshot_date, user_id AS key_value,
        count(*) AS row_count, count(DISTINCT (signup_date, country)) AS version_count
    FROM user_snapshots GROUP BY ALL
    UNION ALL
    SELECT 'products', snapshot_date, product_id, count(*), count(DISTINCT (category, price))
    FROM product_snapshots GROUP BY ALL
    UNION ALL
    SELECT 'orders', snapshot_date, order_id, count(*), count(DISTINCT (user_id, product_id, quantity, total_amount))
    FROM order_snapshots GROUP BY ALL
)
SELECT * FROM per_key WHERE key_value IS NULL OR row_count > 1
