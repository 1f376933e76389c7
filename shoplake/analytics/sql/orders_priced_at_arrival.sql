WITH prices AS {{daily_prices}}, arrivals AS (
    SELECT order_id, product_id, snapshot_date AS first_seen
    FROM order_snapshots
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY snapshot_date, product_id) = 1
)
SELECT
    arrivals.*,
    listed.snapshot_date AS price_date,
    listed.price AS price_at_arrival,
    (SELECT arg_max(price, snapshot_date) FROM prices WHERE prices.product_id = arrivals.product_id) AS latest_price
FROM arrivals
ASOF LEFT JOIN prices listed ON arrivals.product_id = listed.product_id AND first_seen >= listed.snapshot_date
