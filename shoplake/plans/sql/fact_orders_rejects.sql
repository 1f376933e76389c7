SELECT order_id, user_id, product_id, duplicate_key, text_too_long, money_out_of_range
FROM {{joined_snapshot_orders}}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM order_snapshots)
    AND (duplicate_key OR text_too_long OR money_out_of_range)
