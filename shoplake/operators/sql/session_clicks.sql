-- Clicks with the number of their session.
WITH marked AS (
    SELECT *, epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER in_order) > 1800000000 AS follows_gap
    FROM {{user_clicks}}
    WINDOW in_order AS (PARTITION BY userid ORDER BY event_timestamp, record_id)
)
SELECT
    *,
    count(*) FILTER (follows_gap) OVER (PARTITION BY userid ORDER BY event_timestamp, record_id) AS session_no
FROM marked
