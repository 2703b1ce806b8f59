WITH counters AS (
    SELECT user_id, user_id IN (SELECT user_id FROM blocked_users) AS is_listed, clicks
    FROM (SELECT user_id, count(*) AS clicks FROM ad_clicks GROUP BY day, user_id, ad_id)
)
SELECT
    daily_limit,
    count(DISTINCT user_id) FILTER (is_listed) AS listed_users,
    count(DISTINCT user_id) FILTER (NOT is_listed) AS other_users,
    listed_users / (SELECT nullif(count(DISTINCT user_id), 0) FROM counters WHERE is_listed)
        AS listed_share
FROM unnest([5, 10, 20, 50, 100, 200, 500]) limits (daily_limit)
LEFT JOIN counters ON clicks > daily_limit
GROUP BY daily_limit
