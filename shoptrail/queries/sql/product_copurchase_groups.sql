WITH RECURSIVE contents AS (
    SELECT DISTINCT
        session_id,
        order_product_ids,
        unnest(regexp_extract_all(order_product_ids, '[^,]+')) AS item
    FROM user_visit_action
),
links AS MATERIALIZED (
    SELECT a.item, b.item AS other
    FROM contents a JOIN contents b USING (session_id, order_product_ids)
    WHERE a.item <> b.item
    GROUP BY ALL
    HAVING count(DISTINCT session_id) >= 3
),
labels (item, label) USING KEY (item) AS (
    SELECT DISTINCT item, item FROM links
    UNION ALL
    SELECT links.other, min(labels.label)
    FROM labels
    JOIN links USING (item)
    JOIN recurring.labels known ON known.item = links.other
    WHERE labels.label < known.label
    GROUP BY ALL
)
SELECT
    item AS product_id,
    label AS group_id,
    count(*) OVER (PARTITION BY label) AS group_size,
    link_count
FROM labels
JOIN (SELECT item, count(*) AS link_count FROM links GROUP BY ALL) USING (item)
