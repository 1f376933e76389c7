SELECT
    cart.record_id, cart.userid, cart.url,
    cart.event_timestamp AS cart_at,
    CASE WHEN paid.event_timestamp <= cart.event_timestamp + INTERVAL 30 MINUTE
        THEN paid.event_timestamp END AS checkout_at,
    checkout_at IS NULL AS abandoned
FROM (FROM {{user_clicks}} WHERE action = 'add_to_cart') cart
ASOF LEFT JOIN (FROM {{user_clicks}} WHERE action = 'checkout') paid
    ON cart.userid = paid.userid AND cart.event_timestamp < paid.event_timestamp
