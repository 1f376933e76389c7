WITH clicks AS (
    SELECT *, event_timestamp::DATE AS event_date FROM {{user_clicks}}
), viewed AS (
    SELECT *, min(event_timestamp) FILTER (action = 'view_item') OVER (PARTITION BY event_date, userid) AS view_at
    FROM clicks
), carted AS (
    SELECT
        *,
        min(event_timestamp) FILTER (action = 'add_to_cart' AND event_timestamp > view_at)
            OVER (PARTITION BY event_date, userid) AS cart_at
    FROM viewed
)
SELECT
    event_date,
    count(DISTINCT userid) AS active_users,
    count(DISTINCT userid) FILTER (view_at IS NOT NULL) AS viewed_users,
    count(DISTINCT userid) FILTER (cart_at IS NOT NULL) AS carted_users,
    count(DISTINCT userid) FILTER (action = 'checkout' AND event_timestamp > cart_at) AS checkout_users
FROM carted
GROUP BY event_date
