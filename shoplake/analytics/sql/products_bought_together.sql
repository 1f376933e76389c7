WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers FROM {{current_purchases}}
)
SELECT
    a.product_id AS product_a,
    b.product_id AS product_b,
    count(*) AS common_buyers,
    a.buyers AS buyers_a,
    b.buyers AS buyers_b,
    count(*) * (SELECT count(DISTINCT user_id) FROM purchases) / (a.buyers * b.buyers) AS lift
FROM purchases a
JOIN purchases b ON a.user_id = b.user_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 2
