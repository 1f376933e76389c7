WITH clicks AS (
    SELECT *, max(event_timestamp) FILTER (action = 'checkout') OVER (PARTITION BY userid) AS last_checkout
    FROM {{user_clicks}}
)
SELECT
    userid,
    count(*) AS event_count,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen,
    last(url ORDER BY event_timestamp, record_id) AS last_url,
    last(action ORDER BY event_timestamp, record_id) AS last_action,
    count(*) FILTER (action = 'add_to_cart' AND (last_checkout IS NULL OR event_timestamp > last_checkout))
        AS open_cart_count
FROM clicks
GROUP BY userid
