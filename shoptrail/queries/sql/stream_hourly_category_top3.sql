WITH counts AS (
    SELECT
        action_time[:13] AS hour,
        category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM (SELECT action_time, kind, unnest(categories) AS category_id FROM timed_visits)
    GROUP BY ALL
)
SELECT
    hour,
    row_number() OVER (
        PARTITION BY hour ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank,
    * EXCLUDE (hour)
FROM counts
QUALIFY rank <= 3
