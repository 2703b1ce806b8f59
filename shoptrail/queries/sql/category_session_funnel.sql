WITH actions AS (
    SELECT session_id, action_time, kind, unnest(categories) AS category_id FROM classified_visits
),
clicked AS (
    SELECT category_id, session_id, min(action_time) AS first_click
    FROM actions
    WHERE kind = 'click'
    GROUP BY ALL
),
ordered AS (
    SELECT category_id, session_id, min(action_time) AS first_order
    FROM actions JOIN clicked USING (category_id, session_id)
    WHERE kind = 'order' AND action_time >= first_click
    GROUP BY ALL
),
paid AS (
    SELECT category_id, session_id, min(action_time) AS first_payment
    FROM actions JOIN ordered USING (category_id, session_id)
    WHERE kind = 'pay' AND action_time >= first_order
    GROUP BY ALL
)
SELECT
    category_id,
    count(*) AS click_sessions,
    count(first_order) AS order_sessions,
    count(first_payment) AS pay_sessions,
    order_sessions / click_sessions AS order_rate,
    pay_sessions / nullif(order_sessions, 0) AS pay_rate
FROM clicked
LEFT JOIN ordered USING (category_id, session_id)
LEFT JOIN paid USING (category_id, session_id)
GROUP BY category_id
