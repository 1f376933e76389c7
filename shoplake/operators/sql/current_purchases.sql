SELECT DISTINCT user_id, product_id
FROM order_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM order_snapshots)
    AND user_id IS NOT NULL AND product_id IS NOT NULL
