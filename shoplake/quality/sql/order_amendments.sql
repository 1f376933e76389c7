WITH daily AS (
    FROM order_snapshots
    WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(total_amount)
    QUALIFY row_number() OVER (
        PARTITION BY order_id, snapshot_date ORDER BY total_amount DESC, quantity DESC, user_id DESC, product_id DESC
    ) = 1
)
SELECT
    later.order_id, later.snapshot_date, earlier.snapshot_date AS previous_date,
    concat_ws(
        ',',
        CASE WHEN later.total_amount <> earlier.total_amount THEN 'total_amount' END,
        CASE WHEN later.quantity <> earlier.quantity THEN 'quantity' END,
        CASE WHEN later.user_id <> earlier.user_id THEN 'user_id' END,
        CASE WHEN later.product_id <> earlier.product_id THEN 'product_id' END
    ) AS changed_columns,
    earlier.quantity AS old_quantity, later.quantity, earlier.total_amount AS old_total_amount, later.total_amount
FROM daily AS later
ASOF JOIN daily AS earlier ON later.order_id = earlier.order_id AND later.snapshot_date > earlier.snapshot_date
WHERE changed_columns <> ''
