WITH actions AS (
    SELECT
        CASE
            WHEN click_product_id > -1 THEN 'click'
            WHEN order_product_ids IS NOT NULL THEN 'order'
            WHEN pay_product_ids IS NOT NULL THEN 'pay'
        END AS kind,
        CASE kind
            WHEN 'click' THEN click_product_id::VARCHAR
            WHEN 'order' THEN order_product_ids
            WHEN 'pay' THEN pay_product_ids
        END AS ids
    FROM user_visit_action
),
catalogue AS (
    SELECT product_id::VARCHAR AS product_id, min(product_name) AS product_name
    FROM product_info
    GROUP BY ALL
)
SELECT
    product_id,
    product_name,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count,
    order_count / nullif(click_count, 0) AS order_rate
FROM (SELECT kind, unnest(regexp_extract_all(ids, '[^,]+')) AS product_id FROM actions)
LEFT JOIN catalogue USING (product_id)
GROUP BY product_id, product_name
