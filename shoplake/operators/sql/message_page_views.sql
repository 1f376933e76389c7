SELECT window_start, window_end, url, count(*) AS view_count
FROM {{countable_messages}}
GROUP BY ALL
