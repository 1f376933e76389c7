SELECT
    country,
    category,
    (row_number() OVER (PARTITION BY country, category ORDER BY sum(total_amount) DESC, product_id))::INTEGER
        AS product_rank,
    product_id,
    count(*) AS order_count,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM {{current_order_fact}}
GROUP BY country, category, product_id
QUALIFY product_rank <= 5
