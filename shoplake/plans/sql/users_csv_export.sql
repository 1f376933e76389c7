SELECT nullif(user_id, '') AS user_id, nullif(signup_date, '') AS signup_date, nullif(country, '') AS country
FROM user_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots)
