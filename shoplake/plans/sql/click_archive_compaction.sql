WITH unique_events AS (
    SELECT eventid, userid, url, event_timestamp, action, min(archived_at) AS archived_at, count(*) AS copies
    FROM click_history
    GROUP BY ALL
)
SELECT
    event_timestamp::DATE AS event_date,
    sum(copies)::BIGINT AS input_rows,
    count(*) AS kept_rows,
    count(*) FILTER (archived_at::DATE <> event_timestamp::DATE) AS moved_rows,
    count(DISTINCT eventid) AS distinct_event_ids
FROM unique_events
GROUP BY 1
