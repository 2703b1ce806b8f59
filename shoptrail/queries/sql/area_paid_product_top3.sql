WITH counts AS (
    SELECT area, extend_info, product_name, count(*) AS pay_count
    FROM (
        SELECT city_id, unnest(regexp_extract_all(pay_product_ids, '[^,]+')) AS item
        FROM user_visit_action
    )
    JOIN city_info USING (city_id)
    JOIN product_info ON item = product_id::VARCHAR
    GROUP BY ALL
)
SELECT
    area,
    extend_info,
    product_name,
    rank() OVER (PARTITION BY area, extend_info ORDER BY pay_count DESC)::INT AS rank,
    pay_count,
    pay_count / sum(pay_count) OVER (PARTITION BY area, extend_info) AS share
FROM counts
QUALIFY rank <= 3
