-- The visits that are filed under a real day.
SELECT *, try_strptime(date, '%Y-%m-%d')::DATE AS calendar_day
FROM classified_visits
WHERE strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date
