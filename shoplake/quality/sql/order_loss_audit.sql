WITH audited AS (
    SELECT
        order_id, user_id, product_id,
        CASE
            WHEN order_id || user_id || product_id || quantity IS NULL OR isnan(total_amount) IS NOT FALSE
                THEN 'incomplete_order'
            WHEN NOT EXISTS (
                FROM user_snapshots u WHERE u.snapshot_date = o.snapshot_date AND u.user_id = o.user_id
            ) THEN 'unknown_user'
            WHEN NOT EXISTS (
                FROM user_snapshots u
                WHERE u.snapshot_date = o.snapshot_date AND u.user_id = o.user_id
                    AND signup_date IS NOT NULL AND country IS NOT NULL
            ) THEN 'incomplete_user'
            WHEN NOT EXISTS (
                FROM product_snapshots p WHERE p.snapshot_date = o.snapshot_date AND p.product_id = o.product_id
            ) THEN 'unknown_product'
            WHEN NOT EXISTS (
                FROM product_snapshots p
                WHERE p.snapshot_date = o.snapshot_date AND p.product_id = o.product_id
                    AND category IS NOT NULL AND NOT isnan(price)
            ) THEN 'incomplete_product'
        END AS reason
    FROM order_snapshots o
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM order_snapshots)
)
SELECT * FROM audited WHERE reason IS NOT NULL
