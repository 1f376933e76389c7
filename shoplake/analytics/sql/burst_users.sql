WITH sized AS (
    SELECT *, count(*) OVER last_minute AS burst_size
    FROM (SELECT DISTINCT eventid, userid, url, event_timestamp, action FROM {{user_clicks}})
    WINDOW last_minute AS (
        PARTITION BY userid ORDER BY epoch_us(event_timestamp) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
    )
)
SELECT
    userid,
    max(burst_size) AS peak_events,
    first(event_timestamp ORDER BY burst_size DESC, event_timestamp) AS peak_at,
    count(*) AS event_count,
    count(*) FILTER (burst_size >= 30) AS fast_events
FROM sized
GROUP BY userid
HAVING peak_events >= 30
