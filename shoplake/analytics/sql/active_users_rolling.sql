WITH visits AS (
    SELECT DISTINCT
        userid,
        event_timestamp::DATE AS visit_date,
        min(event_timestamp::DATE) OVER (PARTITION BY userid) AS first_date
    FROM {{user_clicks}}
)
SELECT
    event_date,
    count(DISTINCT userid) FILTER (visit_date = event_date) AS daily_users,
    count(DISTINCT userid) FILTER (visit_date > event_date - 7) AS users_7d,
    count(DISTINCT userid) AS users_28d,
    count(DISTINCT userid) FILTER (first_date = event_date) AS new_users
FROM (SELECT DISTINCT visit_date AS event_date FROM visits)
JOIN visits ON visit_date BETWEEN event_date - 27 AND event_date
GROUP BY event_date
