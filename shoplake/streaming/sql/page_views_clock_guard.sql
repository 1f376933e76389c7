WITH plausible AS (
    SELECT *, date_trunc('hour', received_at) AS delivery_hour, date_trunc('minute', event_timestamp) AS window_start
    FROM {{parsed_messages clock_fault_messages}}
    WHERE event_timestamp <= received_at + INTERVAL 1 MINUTE
), cutoffs AS (
    SELECT delivery_hour, max(max(event_timestamp)) OVER earlier - INTERVAL 1 MINUTE AS cutoff
    FROM plausible
    GROUP BY delivery_hour
    WINDOW earlier AS (ORDER BY delivery_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, url, count(*) AS view_count
FROM plausible
JOIN cutoffs USING (delivery_hour)
WHERE length(url) <= 255 AND (cutoff IS NULL OR window_end > cutoff)
GROUP BY ALL
