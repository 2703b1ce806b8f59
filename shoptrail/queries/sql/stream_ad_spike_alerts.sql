WITH hourly AS (
    SELECT ad_id, arrival_ms // 3600000 AS hour_number, count(*) AS click_count
    FROM unlisted_clicks
    GROUP BY ALL
)
SELECT
    ad_id,
    strftime(epoch_ms(hour_number * 3600000), '%Y-%m-%d %H:%M') AS hour,
    click_count,
    (sum(click_count) OVER day_before - click_count)::BIGINT AS previous_count
FROM hourly
WINDOW day_before AS (PARTITION BY ad_id ORDER BY hour_number RANGE 24 PRECEDING)
QUALIFY click_count >= 20 AND 24 * click_count > 3 * previous_count
