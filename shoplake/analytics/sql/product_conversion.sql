WITH looks AS (
    SELECT
        'prod' || nullif(regexp_extract(lower(trim(split_part(url, '?', 1), ' /')), '^product/(\d+)$', 1), '')
            AS product_id,
        count(*) FILTER (action = 'view_item') AS views,
        count(*) FILTER (action = 'add_to_cart') AS carts,
        list(DISTINCT userid) FILTER (action = 'view_item' AND userid IS NOT NULL) AS viewers
    FROM click_history
    GROUP BY 1
), bought AS (
    SELECT product_id, list(user_id) AS buyers FROM {{current_purchases}} GROUP BY product_id
), catalogue AS (
    SELECT DISTINCT product_id
    FROM product_snapshots
    WHERE product_id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM product_snapshots)
)
SELECT
    product_id,
    coalesce(views, 0) AS view_count,
    coalesce(carts, 0) AS cart_count,
    coalesce(len(viewers), 0) AS viewer_count,
    coalesce(len(buyers), 0) AS buyer_count,
    coalesce(len(list_intersect(viewers, buyers)), 0) AS converted_count,
    converted_count / nullif(viewer_count, 0) AS conversion_rate
FROM catalogue
LEFT JOIN looks USING (product_id)
LEFT JOIN bought USING (product_id)
