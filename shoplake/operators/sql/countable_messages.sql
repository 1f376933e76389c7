-- The messages that can reach the page-view fact, with their minute and their hour of arrival.
SELECT
    *,
    date_trunc('minute', event_timestamp) AS window_start,
    date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS window_end,
    date_trunc('hour', received_at) AS delivery_hour
FROM {{parsed_messages}}
WHERE event_timestamp IS NOT NULL AND length(url) <= 255
