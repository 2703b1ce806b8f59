WITH counts AS (
    SELECT
        date,
        calendar_day,
        category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM (SELECT date, calendar_day, kind, unnest(categories) AS category_id FROM dated_visits)
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY date
            ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
        )::INT AS rank
    FROM counts
)
SELECT
    today.date,
    today.rank,
    today.category_id,
    today.click_count,
    today.order_count,
    today.pay_count,
    yesterday.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked yesterday
    ON yesterday.category_id = today.category_id AND yesterday.calendar_day = today.calendar_day - 1
WHERE today.rank <= 10
