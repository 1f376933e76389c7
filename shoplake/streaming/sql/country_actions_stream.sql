WITH countries AS (
    SELECT user_id AS userid, min(country) AS country
    FROM user_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM user_snapshots)
    GROUP BY ALL
)
SELECT
    date_trunc('minute', event_timestamp) AS window_start,
    country,
    count(*) AS event_count,
    count(*) FILTER (action = 'add_to_cart') AS cart_count,
    count(*) FILTER (action = 'checkout') AS checkout_count
FROM {{parsed_messages}}
LEFT JOIN countries USING (userid)
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
