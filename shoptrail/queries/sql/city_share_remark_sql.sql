-- The clicks and the city remark of every area and product name.
WITH by_city AS (
    SELECT area, product_name, city_name, count(*) AS clicks
    FROM user_visit_action
    JOIN city_info USING (city_id)
    JOIN product_info ON click_product_id = product_id
    WHERE click_product_id > -1
    GROUP BY ALL
),
by_product AS (
    SELECT
        area,
        product_name,
        sum(clicks)::BIGINT AS click_count,
        coalesce(sum(clicks) FILTER (city_name IS NOT NULL), 1)::BIGINT AS whole,
        (list(city_name ORDER BY clicks DESC, city_name) FILTER (city_name IS NOT NULL))[:2] AS top,
        (list(clicks ORDER BY clicks DESC) FILTER (city_name IS NOT NULL))[:2] AS top_clicks
    FROM by_city
    GROUP BY area, product_name
),
shares AS (
    SELECT
        *,
        unnest(list_append(top, '其他')) AS label,
        unnest(list_append(top_clicks, whole - coalesce(list_sum(top_clicks), 0))) AS part,
        generate_subscripts(list_append(top, '其他'), 1) AS place
    FROM by_product
)
SELECT
    area,
    product_name,
    click_count,
    string_agg(
        label || printf(':%.2f%%', round_even(10000 * part / whole, 0) / 100), ', ' ORDER BY place
    ) AS remark
FROM shares
GROUP BY ALL
