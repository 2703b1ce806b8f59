SELECT
    concat_ws(':', day, area, city, ad_id) AS field,
    count(*) AS published_count,
    count(*) - count(DISTINCT (log_shard, log_offset)) AS repeat_count,
    count(DISTINCT (log_shard, log_offset)) FILTER (is_new) AS blocked_count,
    nullif(published_count - repeat_count - blocked_count, 0) AS click_count
FROM unlisted_clicks
LEFT JOIN ad_blacklist_update USING (user_id)
GROUP BY field
