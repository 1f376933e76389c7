WITH minutes AS (
    SELECT date_trunc('minute', event_timestamp) AS minute_start, url, count(*) AS views
    FROM click_history
    WHERE url IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
), hours AS (
    SELECT
        date_trunc('hour', minute_start) AS hour_start, url,
        sum(views)::BIGINT AS view_count, max(views) AS peak_minute_views
    FROM minutes
    GROUP BY ALL
)
SELECT
    hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY view_count DESC, url))::INTEGER AS page_position,
    url, view_count, peak_minute_views,
    view_count / sum(view_count) OVER (PARTITION BY hour_start) AS hour_share
FROM hours
QUALIFY page_position <= 10
