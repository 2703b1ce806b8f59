WITH per_user AS (
    SELECT day, ad_id, user_id IN (SELECT user_id FROM blocked_users) AS is_listed, clicks
    FROM (SELECT day, ad_id, user_id, count(*) AS clicks FROM ad_clicks GROUP BY ALL)
)
SELECT
    day,
    ad_id,
    sum(clicks)::BIGINT AS click_count,
    sum(if(is_listed, clicks, 0))::BIGINT AS listed_count,
    sum(if(is_listed, 0, greatest(clicks - 100, 0)))::BIGINT AS excess_count,
    click_count - listed_count - excess_count AS valid_count
FROM per_user
GROUP BY day, ad_id
