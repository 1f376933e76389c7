SELECT
    userid,
    min(event_timestamp) AS session_start,
    max(event_timestamp) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (action = 'add_to_cart') AS cart_count,
    count(*) FILTER (action = 'checkout') AS checkout_count
FROM {{session_clicks}}
GROUP BY userid, session_no
