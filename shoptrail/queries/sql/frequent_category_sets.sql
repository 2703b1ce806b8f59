WITH RECURSIVE baskets AS (
    SELECT list_distinct(regexp_extract_all(order_category_ids, '[^,]+')) AS items
    FROM (SELECT DISTINCT session_id, action_time, order_category_ids FROM user_visit_action)
    WHERE len(items) > 0
),
subsets AS (
    SELECT items, []::VARCHAR[] AS chosen FROM baskets
    UNION ALL
    SELECT items, list_append(chosen, item)
    FROM (SELECT *, unnest(items) AS item FROM subsets WHERE len(chosen) < 4)
    WHERE chosen = [] OR item > chosen[-1]
)
SELECT
    array_to_string(chosen, ',') AS category_ids,
    len(chosen)::INT AS set_size,
    count(*) AS basket_count,
    count(*) / (SELECT count(*) FROM baskets) AS support
FROM subsets
WHERE len(chosen) > 0
GROUP BY chosen
HAVING count(*) >= 2 AND 1000 * count(*) >= (SELECT count(*) FROM baskets)
