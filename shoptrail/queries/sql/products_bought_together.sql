WITH contents AS (
    SELECT DISTINCT
        [session_id, action_time, order_product_ids] AS basket,
        unnest(regexp_extract_all(order_product_ids, '[^,]+')) AS item
    FROM user_visit_action
),
holding AS (SELECT item, count(*) AS baskets FROM contents GROUP BY ALL),
pairs AS (
    SELECT a.item AS product_id, b.item AS other_id, count(*) AS basket_count
    FROM contents a JOIN contents b ON a.basket = b.basket AND a.item <> b.item
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    product_id,
    row_number() OVER (PARTITION BY product_id ORDER BY basket_count DESC, other_id)::INT AS rank,
    other_id,
    basket_count,
    basket_count / own.baskets AS confidence,
    confidence / (other.baskets / (SELECT count(DISTINCT basket) FROM contents)) AS lift
FROM pairs
JOIN holding own ON own.item = product_id
JOIN holding other ON other.item = other_id
QUALIFY rank <= 5
