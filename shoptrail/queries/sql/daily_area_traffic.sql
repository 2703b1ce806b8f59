SELECT
    CASE grouping(date, area) WHEN 0 THEN 'area' WHEN 1 THEN 'day' ELSE 'all' END AS level,
    date,
    area,
    count(*) AS action_count,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (pay_product_ids IS NOT NULL) AS payer_count
FROM user_visit_action
LEFT JOIN city_info USING (city_id)
GROUP BY ROLLUP (date, area)
HAVING count(*) > 0
