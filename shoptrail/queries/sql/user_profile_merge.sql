SELECT
    user_id,
    min(action_time) AS first_time,
    max(action_time) AS last_time,
    count(*) AS action_count,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    last(city_id ORDER BY action_time, city_id) FILTER (city_id IS NOT NULL) AS last_city_id,
    max(CASE WHEN date < '2019-07-22' THEN 1 ELSE 2 END) AS last_load
FROM classified_visits
WHERE user_id IS NOT NULL
GROUP BY ALL
