SELECT day, count(*) AS record_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT log_shard, log_offset FROM ads_log)
LEFT JOIN (SELECT DISTINCT log_shard, log_offset, day, ts FROM ad_clicks)
    USING (log_shard, log_offset)
GROUP BY ALL
