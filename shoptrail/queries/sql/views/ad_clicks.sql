-- The well-formed records as typed clicks.
SELECT
    log_shard,
    log_offset,
    epoch_us(arrival_time) AS arrival_us,
    floor(epoch_us(arrival_time) / 1000)::BIGINT AS arrival_ms,
    try_cast(fields[1] AS BIGINT) AS ts,
    strftime(epoch_ms(ts), '%Y-%m-%d') AS day,
    fields[2] AS area,
    fields[3] AS city,
    fields[4] AS user_id,
    fields[5] AS ad_id
FROM ad_records
WHERE status = 'ok'
