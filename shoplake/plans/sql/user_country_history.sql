WITH dates AS (
    SELECT snapshot_date, row_number() OVER in_order AS date_no, lead(snapshot_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM user_snapshots)
    WINDOW in_order AS (ORDER BY snapshot_date)
), daily AS (
    SELECT user_id, snapshot_date, min(country) AS country
    FROM user_snapshots
    WHERE user_id IS NOT NULL AND country IS NOT NULL
    GROUP BY ALL
), islands AS (
    SELECT *, date_no - row_number() OVER (PARTITION BY user_id, country ORDER BY snapshot_date) AS island
    FROM daily JOIN dates USING (snapshot_date)
), runs AS (
    SELECT user_id, country, min(snapshot_date) AS valid_from, last(next_date ORDER BY snapshot_date) AS valid_to
    FROM islands
    GROUP BY user_id, country, island
)
SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY valid_from))::INTEGER AS version_no,
    country, valid_from, valid_to
FROM runs
