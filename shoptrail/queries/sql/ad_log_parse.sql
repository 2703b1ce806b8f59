SELECT
    log_shard,
    log_offset,
    'ok' AS status,
    ts,
    area,
    city,
    user_id,
    ad_id,
    day,
    strftime(epoch_ms(ts), '%H:%M') AS minute
FROM ad_clicks
UNION ALL BY NAME
SELECT log_shard, log_offset, status FROM ad_records WHERE status <> 'ok'
