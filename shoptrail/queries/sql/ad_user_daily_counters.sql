SELECT day, user_id, ad_id, count(*) AS click_count, count(*) > 100 AS over_limit
FROM unlisted_clicks
GROUP BY ALL
