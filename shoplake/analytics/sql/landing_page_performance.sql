WITH sessions AS (
    SELECT
        first(url ORDER BY event_timestamp, record_id) AS landing_url,
        count(*) AS clicks,
        bool_or(action = 'checkout') AS checked_out,
        epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp)) AS length_us
    FROM {{session_clicks}}
    GROUP BY userid, session_no
)
SELECT
    landing_url,
    count(*) AS session_count,
    count(*) FILTER (clicks = 1) AS bounce_count,
    count(*) FILTER (checked_out) AS checkout_sessions,
    sum(clicks)::BIGINT AS event_count,
    avg(length_us) / 1e6 AS mean_seconds
FROM sessions
GROUP BY landing_url
