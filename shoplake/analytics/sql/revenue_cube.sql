SELECT
    ['country_category', 'country', 'category', 'total'][grouping(country, category) + 1] AS grain,
    country,
    category,
    count(*) AS order_count,
    count(DISTINCT user_id) AS buyer_count,
    sum(quantity)::BIGINT AS units,
    sum(total_amount)::DECIMAL(20, 2) AS revenue
FROM {{current_order_fact}}
GROUP BY CUBE (country, category)
HAVING count(*) > 0
