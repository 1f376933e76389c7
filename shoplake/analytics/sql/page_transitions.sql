SELECT
    url AS from_url,
    next_url AS to_url,
    count(*) AS move_count,
    count(DISTINCT userid) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY url) AS move_share
FROM {{clicks_with_successor}}
WHERE url <> next_url
GROUP BY url, next_url
