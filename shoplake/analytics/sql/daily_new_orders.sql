SELECT
    first_seen,
    category,
    count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS revenue,
    (sum(sum(total_amount)) OVER (PARTITION BY category ORDER BY first_seen))::DECIMAL(20, 2) AS running_revenue
FROM {{current_order_fact}}
JOIN (SELECT order_id, min(snapshot_date) AS first_seen FROM order_snapshots GROUP BY ALL) USING (order_id)
GROUP BY first_seen, category
