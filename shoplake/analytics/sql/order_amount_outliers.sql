WITH fact AS {{current_order_fact}}, quartiles AS (
    SELECT
        category,
        list(total_amount ORDER BY total_amount)[(count(*) + 3) // 4] AS lower_quartile,
        list(total_amount ORDER BY total_amount)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM fact
    GROUP BY category
)
SELECT order_id, category, total_amount, lower_quartile, upper_quartile
FROM fact
JOIN quartiles USING (category)
WHERE total_amount > upper_quartile + 3 * (upper_quartile - lower_quartile)
    OR total_amount < lower_quartile - 3 * (upper_quartile - lower_quartile)
