WITH flagged AS (
    SELECT
        'users' AS table_name, snapshot_date, ['user_id', 'signup_date', 'country'] AS names,
        [user_id IS NULL, signup_date IS NULL, country IS NULL] AS flags
    FROM user_snapshots
    UNION ALL
    SELECT
        'products', snapshot_date, ['product_id', 'category', 'price'],
        [product_id IS NULL, category IS NULL, isnan(price) IS NOT FALSE]
    FROM product_snapshots
    UNION ALL
    SELECT
        'orders', snapshot_date, ['order_id', 'user_id', 'product_id', 'quantity', 'total_amount'],
        [order_id IS NULL, user_id IS NULL, product_id IS NULL, quantity IS NULL, isnan(total_amount) IS NOT FALSE]
    FROM order_snapshots
), cells AS (
    SELECT *, unnest(names) AS column_name, unnest(flags) AS is_missing, list_sum(flags::INTEGER[]) AS gaps
    FROM flagged
)
SELECT
    table_name, snapshot_date, column_name,
    count(*) AS row_count,
    count(*) FILTER (gaps > 0) AS dropped_count,
    count(*) FILTER (is_missing) AS missing_count,
    count(*) FILTER (is_missing AND gaps = 1) AS sole_cause_count
FROM cells
GROUP BY ALL
