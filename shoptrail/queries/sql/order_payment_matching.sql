SELECT
    orders.session_id,
    orders.action_time AS order_time,
    orders.order_product_ids AS product_ids,
    count(payments.moment) > 0 AS is_paid,
    min(payments.moment - orders.moment) AS seconds_to_pay
FROM timed_visits orders
LEFT JOIN timed_visits payments
    ON payments.session_id = orders.session_id
    AND payments.pay_product_ids = orders.order_product_ids
    AND payments.moment BETWEEN orders.moment AND orders.moment + 1800
WHERE orders.order_product_ids IS NOT NULL
GROUP BY ALL
