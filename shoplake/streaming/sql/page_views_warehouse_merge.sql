WITH staged AS (
    SELECT
        delivery_hour,
        count(*) AS views,
        delivery_hour = min(delivery_hour) OVER (PARTITION BY window_start, url) AS is_new
    FROM {{countable_messages}}
    GROUP BY delivery_hour, window_start, url
), merges AS (
    SELECT
        delivery_hour,
        count(*) FILTER (is_new) AS inserted_rows,
        count(*) FILTER (NOT is_new) AS replaced_rows,
        coalesce(sum(views), 0) AS views
    FROM (SELECT DISTINCT date_trunc('hour', received_at) AS delivery_hour FROM click_messages)
    LEFT JOIN staged USING (delivery_hour)
    GROUP BY delivery_hour
)
SELECT
    delivery_hour, inserted_rows, replaced_rows,
    (sum(inserted_rows) OVER (ORDER BY delivery_hour))::BIGINT AS table_rows,
    (sum(views) OVER (ORDER BY delivery_hour))::BIGINT AS view_total
FROM merges
