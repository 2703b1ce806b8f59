WITH stays AS (
    SELECT
        page_id,
        lead(moment) OVER (PARTITION BY session_id ORDER BY moment, page_id) - moment AS stay
    FROM timed_visits
)
SELECT
    page_id,
    count(*) AS stay_count,
    avg(stay) AS mean_seconds,
    list(stay ORDER BY stay)[(count(*) + 1) // 2] AS median_seconds,
    list(stay ORDER BY stay)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM stays
WHERE stay <= 1800
GROUP BY page_id
