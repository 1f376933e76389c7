SELECT
    product_id,
    snapshot_date,
    lag(snapshot_date) OVER by_date AS previous_date,
    lag(price) OVER by_date AS old_price,
    price AS new_price,
    price / nullif(lag(price) OVER by_date, 0) AS price_ratio
FROM {{daily_prices}}
WINDOW by_date AS (PARTITION BY product_id ORDER BY snapshot_date)
QUALIFY old_price <> new_price
