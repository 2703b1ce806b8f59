-- The visits with a real time, and that time in epoch seconds.
SELECT *, epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'))::BIGINT AS moment
FROM classified_visits
WHERE strftime(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = action_time
