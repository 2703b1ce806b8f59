WITH moments AS (
    SELECT
        user_id,
        ts,
        coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000, true) AS opens
    FROM (SELECT DISTINCT user_id, ts FROM unlisted_clicks WHERE user_id <> '')
),
started AS (
    SELECT *, max(ts) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS start_ts
    FROM moments
)
SELECT
    user_id,
    start_ts,
    max(ts) AS end_ts,
    count(*) AS click_count,
    count(DISTINCT ad_id) AS ad_count
FROM unlisted_clicks JOIN started USING (user_id, ts)
GROUP BY ALL
