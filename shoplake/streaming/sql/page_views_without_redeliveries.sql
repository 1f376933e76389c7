SELECT window_start, window_end, url, count(DISTINCT (eventid, userid, event_timestamp, action)) AS view_count
FROM {{countable_messages}}
GROUP BY ALL
