SELECT
    session_id,
    min(user_id) AS user_id,
    min(action_time) AS start_time,
    max(action_time) AS end_time,
    max(moment) - min(moment) AS duration_seconds,
    count(*) AS action_count,
    count(DISTINCT page_id) AS page_count,
    count(search_keyword) AS search_count,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM timed_visits
GROUP BY session_id
