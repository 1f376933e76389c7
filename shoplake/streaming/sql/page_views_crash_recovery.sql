SELECT
    window_start,
    url,
    nullif(count(*) FILTER (delivery_hour < (SELECT date_trunc('hour', max(received_at)) FROM click_messages)), 0)
        AS count_before,
    count(*) AS view_count
FROM {{countable_messages}}
GROUP BY window_start, url
