WITH active AS (
    SELECT *, min(calendar_day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, calendar_day FROM dated_visits WHERE user_id IS NOT NULL)
),
cohorts AS (SELECT first_day, count(DISTINCT user_id) AS cohort_size FROM active GROUP BY ALL)
SELECT
    strftime(first_day, '%Y-%m-%d') AS cohort_date,
    (calendar_day - first_day)::INT AS day_offset,
    count(*) AS active_users,
    cohort_size,
    active_users / cohort_size AS retention
FROM active JOIN cohorts USING (first_day)
GROUP BY first_day, calendar_day, cohort_size
