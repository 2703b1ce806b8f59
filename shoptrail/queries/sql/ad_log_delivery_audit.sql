SELECT
    log_shard,
    min(log_offset) AS first_offset,
    max(log_offset) AS last_offset,
    count(DISTINCT log_offset) AS record_count,
    count(*) - record_count AS repeat_count,
    last_offset - first_offset + 1 - record_count AS missing_count
FROM ads_log
GROUP BY log_shard
