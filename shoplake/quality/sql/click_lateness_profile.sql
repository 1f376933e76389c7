WITH clocked AS (
    SELECT *, max(event_timestamp) FILTER (event_timestamp <= archived_at) OVER earlier AS clock
    FROM click_history
    WHERE event_timestamp IS NOT NULL
    WINDOW earlier AS (ORDER BY epoch_us(archived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), tried AS (
    SELECT *, unnest([1, 5, 15, 60, 1440]) AS limit_minutes FROM clocked
)
SELECT
    archived_at::DATE AS archive_date,
    limit_minutes,
    count(*) AS event_count,
    count(*) FILTER (date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE <= clock - to_minutes(limit_minutes))
        AS lost_count
FROM tried
GROUP BY 1, 2
