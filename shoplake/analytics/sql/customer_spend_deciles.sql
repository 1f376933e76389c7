SELECT
    user_id,
    count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS revenue,
    row_number() OVER by_spend AS spend_rank,
    (1 + 10 * (row_number() OVER by_spend - 1) // count(*) OVER ())::INTEGER AS decile
FROM {{current_order_fact}}
GROUP BY user_id
WINDOW by_spend AS (ORDER BY sum(total_amount) DESC, user_id)
