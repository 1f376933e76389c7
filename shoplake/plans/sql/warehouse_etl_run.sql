WITH totals AS (
    SELECT 'fact_orders' AS table_name, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS unit_total
    FROM {{csv_order_fact}}
    UNION ALL
    SELECT 'fact_page_views', count(*), coalesce(sum(view_count), 0)::BIGINT FROM {{message_page_views}}
)
SELECT unnest(['operational', 'warehouse']) AS target, * FROM totals
