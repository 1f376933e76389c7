SELECT
    delivery_hour, window_start, window_end, url,
    (sum(count(*)) OVER (PARTITION BY window_start, url ORDER BY delivery_hour))::BIGINT AS view_count
FROM {{countable_messages}}
GROUP BY delivery_hour, window_start, window_end, url
