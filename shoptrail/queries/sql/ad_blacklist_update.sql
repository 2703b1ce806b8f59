SELECT user_id, false AS is_new FROM blocked_users
UNION
SELECT user_id, true FROM unlisted_clicks GROUP BY day, user_id, ad_id HAVING count(*) > 100
