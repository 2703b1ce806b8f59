WITH orders AS (
    SELECT DISTINCT user_id::VARCHAR AS user_id, session_id, moment * 1000 AS ts
    FROM timed_visits
    WHERE user_id IS NOT NULL AND order_product_ids IS NOT NULL
),
touches AS (SELECT user_id, ts, min(ad_id) AS ad_id FROM unlisted_clicks GROUP BY ALL),
credits AS (
    SELECT ad_id, count(*) AS order_count, count(DISTINCT orders.user_id) AS buyer_count
    FROM orders
    ASOF JOIN touches ON touches.user_id = orders.user_id AND touches.ts <= orders.ts
    WHERE orders.ts - touches.ts <= 86400000
    GROUP BY ALL
)
SELECT
    ad_id,
    click_count,
    coalesce(order_count, 0) AS order_count,
    coalesce(buyer_count, 0) AS buyer_count
FROM (SELECT ad_id, count(*) AS click_count FROM unlisted_clicks GROUP BY ALL)
LEFT JOIN credits USING (ad_id)
