SELECT DISTINCT eventid, userid, url, event_timestamp, action
FROM click_history
WHERE event_timestamp IS NOT NULL
