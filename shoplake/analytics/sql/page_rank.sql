WITH RECURSIVE links AS MATERIALIZED {{page_transitions}}, nodes AS MATERIALIZED (
    SELECT url, url NOT IN (SELECT from_url FROM links) AS is_dead_end, count(*) OVER () AS n
    FROM (SELECT from_url AS url FROM links UNION SELECT to_url FROM links)
), scores (iteration, url, score) AS (
    SELECT 0, url, 1 / n FROM nodes
    UNION ALL (
        WITH received AS (
            SELECT to_url AS url, sum(score * move_share) AS inflow
            FROM scores JOIN links ON url = from_url
            GROUP BY to_url
        )
        SELECT
            iteration + 1,
            url,
            0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(is_dead_end, score, 0)) OVER () / n)
        FROM scores
        JOIN nodes USING (url)
        LEFT JOIN received USING (url)
        WHERE iteration < 20
    )
)
SELECT url, score FROM scores WHERE iteration = 20
