WITH deliveries AS (
    SELECT archived_at, row_number() OVER event AS delivery_no, min(archived_at) OVER event AS first_archived
    FROM click_history
    WINDOW event AS (PARTITION BY eventid, userid, url, event_timestamp, action ORDER BY archived_at)
)
SELECT
    first_archived::DATE AS archive_date,
    count(*) FILTER (delivery_no = 1) AS event_count,
    count(*) FILTER (delivery_no = 2) AS redelivered_events,
    count(*) FILTER (delivery_no > 1) AS surplus_copies,
    max(epoch_us(archived_at) - epoch_us(first_archived)) / 1e6 AS longest_delay_seconds
FROM deliveries
GROUP BY ALL
