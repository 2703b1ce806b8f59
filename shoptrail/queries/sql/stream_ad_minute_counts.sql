WITH marked AS (
    SELECT ad_id, ts, arrival_us > (ts // 60000 + 11) * 60000000 AS is_late FROM unlisted_clicks
)
SELECT
    ad_id,
    strftime(epoch_ms(ts), '%Y-%m-%d %H:%M') AS minute,
    count(*) FILTER (NOT is_late) AS click_count,
    count(*) FILTER (is_late) AS late_count
FROM marked
GROUP BY ALL
