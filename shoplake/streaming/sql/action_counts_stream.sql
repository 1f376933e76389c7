SELECT
    date_trunc('minute', event_timestamp) AS window_start,
    date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS window_end,
    action,
    count(*) AS event_count
FROM {{parsed_messages}}
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
