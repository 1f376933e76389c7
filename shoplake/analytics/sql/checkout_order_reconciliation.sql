WITH periods AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT snapshot_date FROM order_snapshots)
    QUALIFY previous_date IS NOT NULL
), checkouts AS (
    SELECT snapshot_date, userid AS user_id, count(DISTINCT (eventid, event_timestamp)) AS found
    FROM {{user_clicks}}
    JOIN periods ON event_timestamp::DATE > previous_date AND event_timestamp::DATE <= snapshot_date
    WHERE action = 'checkout'
    GROUP BY ALL
), new_orders AS (
    SELECT snapshot_date, user_id, count(DISTINCT order_id) AS found
    FROM order_snapshots o
    JOIN periods USING (snapshot_date)
    WHERE user_id IS NOT NULL
        AND NOT EXISTS (FROM order_snapshots e WHERE e.order_id = o.order_id AND e.snapshot_date < o.snapshot_date)
    GROUP BY ALL
)
SELECT
    snapshot_date, user_id,
    coalesce(checkouts.found, 0) AS checkout_count, coalesce(new_orders.found, 0) AS order_count
FROM checkouts
FULL JOIN new_orders USING (snapshot_date, user_id)
WHERE checkout_count <> order_count
