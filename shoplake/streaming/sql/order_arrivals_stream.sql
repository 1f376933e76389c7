SELECT
    order_id, user_id, product_id, quantity, total_amount,
    min(snapshot_date) OVER same_order AS first_seen,
    snapshot_date AS last_seen,
    (count(DISTINCT snapshot_date) OVER same_order)::INTEGER AS days_seen
FROM order_snapshots
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(total_amount)
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY snapshot_date DESC, total_amount DESC, quantity DESC, user_id DESC, product_id DESC
) = 1
