WITH counts AS (
    SELECT
        condition_id,
        category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM (SELECT condition_id, kind, unnest(categories) AS category_id FROM requested_visits)
    GROUP BY ALL
)
SELECT
    condition_id,
    row_number() OVER (
        PARTITION BY condition_id
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank,
    * EXCLUDE (condition_id)
FROM counts
QUALIFY rank <= 10
