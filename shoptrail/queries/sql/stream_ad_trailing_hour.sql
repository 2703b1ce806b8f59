SELECT
    strftime(epoch_ms((arrival_ms // 300000 + ahead) * 300000), '%Y-%m-%d %H:%M') AS window_end,
    ad_id,
    count(*) AS click_count
FROM (SELECT ad_id, arrival_ms, unnest(generate_series(1, 12)) AS ahead FROM unlisted_clicks)
GROUP BY ALL
