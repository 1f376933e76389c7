SELECT product_id, snapshot_date, max(price) AS price
FROM product_snapshots
WHERE product_id IS NOT NULL AND isfinite(price)
GROUP BY ALL
