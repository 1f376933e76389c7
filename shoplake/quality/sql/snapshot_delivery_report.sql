WITH uploads AS (
    SELECT 'users' AS table_name, snapshot_date, count(*) AS row_count FROM user_snapshots GROUP BY snapshot_date
    UNION ALL
    SELECT 'products', snapshot_date, count(*) FROM product_snapshots GROUP BY snapshot_date
    UNION ALL
    SELECT 'orders', snapshot_date, count(*) FROM order_snapshots GROUP BY snapshot_date
), days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM uploads
), expected AS (
    SELECT unnest(['users', 'products', 'orders']) AS table_name, snapshot_date FROM days
)
SELECT
    expected.table_name,
    expected.snapshot_date,
    coalesce(today.row_count, 0) AS row_count,
    earlier.row_count AS previous_row_count,
    CASE
        WHEN today.row_count IS NULL THEN 'missing'
        WHEN 100 * today.row_count < 90 * earlier.row_count THEN 'shrunk'
        ELSE 'ok'
    END AS status
FROM expected
LEFT JOIN uploads today USING (table_name, snapshot_date)
ASOF LEFT JOIN uploads earlier
    ON expected.table_name = earlier.table_name AND expected.snapshot_date > earlier.snapshot_date
