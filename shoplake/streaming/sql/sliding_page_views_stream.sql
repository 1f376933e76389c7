WITH spread AS (
    SELECT window_start - to_minutes(unnest(range(5))) AS window_start, url FROM {{countable_messages}}
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, url, count(*) AS view_count
FROM spread
GROUP BY ALL
