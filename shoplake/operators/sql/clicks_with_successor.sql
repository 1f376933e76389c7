-- Clicks on a page, with the url and action of the user's next one if it follows within 30 minutes.
WITH paired AS (
    SELECT
        *,
        lead({'url': url, 'action': action}) OVER in_order AS successor,
        lead(event_timestamp) OVER in_order <= event_timestamp + INTERVAL 30 MINUTE AS in_session
    FROM {{user_clicks}}
    WHERE url IS NOT NULL
    WINDOW in_order AS (PARTITION BY userid ORDER BY event_timestamp, record_id)
)
SELECT
    userid, url, action,
    CASE WHEN in_session THEN successor.url END AS next_url,
    CASE WHEN in_session THEN successor.action END AS next_action
FROM paired
