SELECT unnest(['operational', 'warehouse']) AS target, * FROM {{csv_order_fact}}
