WITH weeks AS (
    SELECT DISTINCT userid, date_trunc('week', event_timestamp)::DATE AS monday FROM {{user_clicks}}
), cohorts AS (
    SELECT userid, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weeks
    GROUP BY userid
)
SELECT
    cohort_week,
    ((monday - cohort_week) // 7)::INTEGER AS week_offset,
    cohort_size,
    count(*) AS active_users,
    count(*) / cohort_size AS retention
FROM weeks
JOIN cohorts USING (userid)
GROUP BY 1, 2, 3
