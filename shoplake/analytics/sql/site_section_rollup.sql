WITH paths AS (
    SELECT
        *,
        translate(trim(regexp_extract(url, '^[^?#]*'), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            .regexp_extract_all('[^/]+') AS segments
    FROM click_history
    WHERE url IS NOT NULL AND event_timestamp IS NOT NULL
), levels AS (
    SELECT *, unnest(range(len(segments) + 1))::INTEGER AS depth FROM paths
)
SELECT
    event_timestamp::DATE AS event_date,
    concat('/', array_to_string(segments[1:depth], '/')) AS section_path,
    depth,
    count(*) AS view_count,
    count(DISTINCT userid) AS visitor_count
FROM levels
GROUP BY ALL
