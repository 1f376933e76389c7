SELECT * EXCLUDE (duplicate_key, text_too_long, money_out_of_range)
FROM {{joined_snapshot_orders}}
WHERE NOT (duplicate_key OR text_too_long OR money_out_of_range)
