SELECT
    category_id,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM (SELECT kind, unnest(categories) AS category_id FROM classified_visits)
GROUP BY ALL
