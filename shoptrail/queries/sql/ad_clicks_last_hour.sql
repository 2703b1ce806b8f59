-- The clicks per ad and minute that arrived in the hour up to the end of the last 6-second step.
SELECT ad_id, strftime(epoch_ms(ts), '%H:%M') AS minute, count(*) AS click_count
FROM unlisted_clicks
WHERE arrival_ms + 3600000 >= (
    SELECT (max(epoch_us(arrival_time)) // 6000000 + 1) * 6000 FROM ads_log
)
GROUP BY ALL
