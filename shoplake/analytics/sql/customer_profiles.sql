WITH per_category AS (
    SELECT user_id, category, count(*) AS order_count, sum(total_amount) AS revenue
    FROM {{current_order_fact}}
    GROUP BY ALL
), buying AS (
    SELECT
        user_id, sum(order_count) AS order_count, sum(revenue) AS revenue,
        first(category ORDER BY per_category.order_count DESC, category) AS top_category
    FROM per_category
    GROUP BY user_id
), browsing AS (
    SELECT
        userid AS user_id, count(*) AS click_count,
        count(DISTINCT event_timestamp::DATE) AS active_days, max(event_timestamp) AS last_click
    FROM {{user_clicks}}
    GROUP BY ALL
), everyone AS (
    SELECT DISTINCT user_id
    FROM user_snapshots
    WHERE user_id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM order_snapshots)
)
SELECT
    user_id,
    coalesce(order_count, 0)::BIGINT AS order_count,
    coalesce(revenue, 0)::DECIMAL(20, 2) AS revenue,
    top_category,
    coalesce(click_count, 0) AS click_count,
    coalesce(active_days, 0) AS active_days,
    last_click
FROM everyone
LEFT JOIN buying USING (user_id)
LEFT JOIN browsing USING (user_id)
