SELECT
    'category_top10' AS report,
    category_id AS key1,
    '' AS key2,
    concat_ws(',', click_count, order_count, pay_count) AS result
FROM category_top10
UNION ALL
SELECT 'hot_category_sessions', category_id, session_id, action_count::VARCHAR
FROM hot_category_sessions
UNION ALL
SELECT 'page_conversion_rate', flow, '', rate
FROM page_conversion_rate
UNION ALL
SELECT 'area_product_top3', area, product_name, click_count || '|' || remark
FROM area_product_top3
