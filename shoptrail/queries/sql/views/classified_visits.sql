-- Every visit with its kind and the categories it names.
SELECT
    *,
    CASE
        WHEN click_category_id <> -1 THEN 'click'
        WHEN order_category_ids IS NOT NULL THEN 'order'
        WHEN pay_category_ids IS NOT NULL THEN 'pay'
    END AS kind,
    CASE kind
        WHEN 'click' THEN [click_category_id::VARCHAR]
        WHEN 'order' THEN regexp_extract_all(order_category_ids, '[^,]+')
        WHEN 'pay' THEN regexp_extract_all(pay_category_ids, '[^,]+')
    END AS categories
FROM user_visit_action
