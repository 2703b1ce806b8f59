SELECT
    CASE WHEN strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date THEN date END AS date,
    count(*) AS row_count,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT user_id) AS user_count
FROM user_visit_action
GROUP BY 1
