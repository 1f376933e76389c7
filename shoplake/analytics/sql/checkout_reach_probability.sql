WITH RECURSIVE visits AS MATERIALIZED (
    FROM {{clicks_with_successor}} WHERE action IS DISTINCT FROM 'checkout'
), chances (step, url, visit_count, reach_probability) AS (
    SELECT 0, url, count(*), 0::DOUBLE FROM visits GROUP BY url
    UNION ALL
    SELECT
        here.step + 1,
        visits.url,
        count(*),
        avg(if(next_action = 'checkout', 1, coalesce(onward.reach_probability, 0)))
    FROM visits
    JOIN chances here ON here.url = visits.url
    LEFT JOIN chances onward ON onward.url = visits.next_url
    WHERE here.step < 10
    GROUP BY here.step, visits.url
)
SELECT url, visit_count, reach_probability FROM chances WHERE step = 10
