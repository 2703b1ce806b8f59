WITH moments AS (
    SELECT
        user_id,
        moment,
        coalesce(moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > 1800, true)
            AS opens
    FROM (SELECT DISTINCT user_id, moment FROM timed_visits)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY moment) AS visit_number
    FROM moments
)
SELECT
    user_id,
    visit_number,
    min(action_time) AS start_time,
    max(action_time) AS end_time,
    count(*) AS action_count,
    count(DISTINCT session_id) AS session_count
FROM timed_visits JOIN numbered USING (user_id, moment)
GROUP BY ALL
