WITH loads AS (
    SELECT
        user_id,
        ts,
        count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE 59999 PRECEDING) AS clicks
    FROM unlisted_clicks
    WHERE user_id <> ''
)
SELECT user_id, max(clicks) AS peak_clicks, min(ts) AS first_ts
FROM loads
WHERE clicks > 20
GROUP BY ALL
