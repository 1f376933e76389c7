WITH RECURSIVE purchases AS (
    FROM {{current_purchases}} QUALIFY count(*) OVER (PARTITION BY product_id) >= 3
), holdings (user_id, products) AS (
    SELECT user_id, [product_id] FROM purchases
    UNION ALL
    SELECT user_id, list_append(products, product_id)
    FROM holdings
    JOIN purchases USING (user_id)
    WHERE len(products) < 4 AND product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 3
), supports AS (
    SELECT products, count(*) AS buyer_count FROM holdings GROUP BY products
), members AS (
    SELECT *, unnest(products) AS product_id FROM supports WHERE len(products) >= 3
)
SELECT
    members.products[1] AS product_1,
    members.products[2] AS product_2,
    members.products[3] AS product_3,
    members.products[4] AS product_4,
    product_id,
    members.buyer_count,
    members.buyer_count / rest.buyer_count AS confidence
FROM members
JOIN supports rest ON rest.products = list_filter(members.products, lambda member: member <> product_id)
