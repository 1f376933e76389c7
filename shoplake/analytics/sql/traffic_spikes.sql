WITH minutes AS (
    SELECT date_trunc('minute', event_timestamp) AS window_start, url, count(*) AS view_count
    FROM click_history
    WHERE url IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT busy.*, coalesce(sum(earlier.view_count), 0)::BIGINT AS previous_hour_views
FROM (FROM minutes WHERE view_count >= 5) busy
LEFT JOIN minutes earlier
    ON earlier.url = busy.url
    AND earlier.window_start >= busy.window_start - INTERVAL 1 HOUR
    AND earlier.window_start < busy.window_start
GROUP BY ALL
HAVING 12 * busy.view_count > previous_hour_views
