SELECT * EXCLUDE (snapshot_date)
FROM {{order_fact_by_date}}
WHERE snapshot_date = (SELECT max(snapshot_date) FROM order_snapshots)
