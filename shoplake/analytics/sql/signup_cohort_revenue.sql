SELECT
    date_trunc('month', signup_date)::DATE AS signup_month,
    count(DISTINCT user_id) AS buyer_count,
    count(DISTINCT user_id) FILTER (orders_of_user > 1) AS repeat_buyer_count,
    count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS orders_of_user FROM {{current_order_fact}})
GROUP BY 1
