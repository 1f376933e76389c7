WITH earning AS (
    SELECT product_id, sum(total_amount)::DECIMAL(20, 2) AS revenue
    FROM {{current_order_fact}}
    GROUP BY ALL
    HAVING revenue > 0
), summed AS (
    SELECT *, sum(revenue) OVER (ORDER BY revenue DESC, product_id) AS running, sum(revenue) OVER () AS total
    FROM earning
)
SELECT
    product_id,
    revenue,
    running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN 100 * (running - revenue) < 80 * total THEN 'A'
        WHEN 100 * (running - revenue) < 95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM summed
