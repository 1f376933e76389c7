SELECT
    date_trunc('minute', event_timestamp) AS window_start,
    date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS window_end,
    url,
    count(*) AS view_count
FROM click_history
WHERE event_timestamp IS NOT NULL AND length(url) <= 255
GROUP BY ALL
