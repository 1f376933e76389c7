WITH RECURSIVE links AS MATERIALIZED {{page_transitions}}, visited AS (
    SELECT url, count(*) AS clicks FROM {{user_clicks}} WHERE url IS NOT NULL GROUP BY url
), paths (url, depth, previous_url) USING KEY (url) AS (
    (SELECT url, 0, NULL::VARCHAR FROM visited ORDER BY clicks DESC, url LIMIT 1)
    UNION ALL
    SELECT to_url, min(depth) + 1, min(from_url)
    FROM paths JOIN links ON url = from_url
    WHERE to_url NOT IN (SELECT url FROM recurring.paths)
    GROUP BY to_url
)
SELECT url, depth, previous_url FROM visited LEFT JOIN paths USING (url)
