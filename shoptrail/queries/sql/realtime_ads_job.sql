SELECT
    'day:area:city:ads' AS store_key,
    concat_ws(':', day, area, city, ad_id) AS field,
    count(*)::VARCHAR AS content
FROM unlisted_clicks
GROUP BY field
UNION ALL
SELECT
    'area:ads:top3' || day,
    area,
    to_json(list(json_object(ad_id, click_count) ORDER BY rank))::VARCHAR
FROM ad_day_area_top3
GROUP BY day, area
UNION ALL
SELECT
    'last_hour_ads_click',
    ad_id,
    to_json(list(json_object(minute, click_count) ORDER BY minute))::VARCHAR
FROM ad_clicks_last_hour
GROUP BY ad_id
