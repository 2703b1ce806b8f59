SELECT log_shard, log_offset, ts, area, city, user_id, ad_id FROM unlisted_clicks
