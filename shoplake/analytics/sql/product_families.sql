WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS neighbour
    FROM {{products_bought_together}}
    WHERE 5 * common_buyers >= buyers_a + buyers_b - common_buyers
), reached (origin, product_id) AS (
    SELECT product_id, product_id FROM {{current_purchases}}
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (product_id)
)
SELECT product_id, min(origin) AS family_id, count(*) AS family_size FROM reached GROUP BY product_id
