SELECT
    paid.record_id, paid.userid,
    paid.event_timestamp AS checkout_at, touch.url AS promo_url, touch.event_timestamp AS promo_at
FROM (FROM {{user_clicks}} WHERE action = 'checkout') paid
LEFT JOIN (FROM {{user_clicks}} WHERE contains(url, 'promo/')) touch
    ON touch.userid = paid.userid
    AND touch.event_timestamp < paid.event_timestamp
    AND touch.event_timestamp >= paid.event_timestamp - INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY paid.record_id ORDER BY touch.event_timestamp DESC, touch.record_id DESC) = 1
