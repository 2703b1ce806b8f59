WITH leaders AS (
    SELECT day, area, ad_id, count(*) AS clicks
    FROM kept_clicks
    GROUP BY day, area, ad_id
    QUALIFY row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ad_id) <= 3
),
last_hour AS (
    SELECT ad_id, strftime(epoch_ms(ts), '%H:%M') AS minute, count(*) AS clicks
    FROM kept_clicks
    WHERE arrival_ms + 3600000 >= (
        SELECT (max(epoch_us(arrival_time)) // 6000000 + 1) * 6000 FROM ads_log
    )
    GROUP BY ALL
)
SELECT 'blacklist' AS store_key, user_id AS field, '' AS content FROM blocked_users
UNION ALL
SELECT 'blacklist', user_id, '' FROM ad_blacklist_feedback WHERE blocked_from IS NOT NULL
UNION ALL
SELECT 'day:userID:adsId', concat_ws(':', day, user_id, ad_id), count(*)::VARCHAR
FROM kept_clicks
GROUP BY 2
UNION ALL
SELECT 'day:area:city:ads', concat_ws(':', day, area, city, ad_id), count(*)::VARCHAR
FROM kept_clicks
GROUP BY 2
UNION ALL
SELECT
    'area:ads:top3' || day,
    area,
    to_json(list(json_object(ad_id, clicks) ORDER BY clicks DESC, ad_id))::VARCHAR
FROM leaders
GROUP BY day, area
UNION ALL
SELECT
    'last_hour_ads_click',
    ad_id,
    to_json(list(json_object(minute, clicks) ORDER BY minute))::VARCHAR
FROM last_hour
GROUP BY ad_id
