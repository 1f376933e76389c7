WITH deliveries AS (
    SELECT date_trunc('hour', received_at) AS delivery_hour, max(event_timestamp) AS newest
    FROM {{parsed_messages}}
    GROUP BY ALL
), cutoffs AS (
    SELECT delivery_hour, max(newest) OVER earlier - INTERVAL 1 MINUTE AS cutoff
    FROM deliveries
    WINDOW earlier AS (ORDER BY delivery_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT window_start, window_end, url, count(*) AS view_count
FROM {{countable_messages}}
JOIN cutoffs USING (delivery_hour)
WHERE cutoff IS NULL OR window_end > cutoff
GROUP BY ALL
