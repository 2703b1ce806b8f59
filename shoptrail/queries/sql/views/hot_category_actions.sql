-- The standard visits, once for each hot category they name.
SELECT *
FROM (SELECT session_id, kind, unnest(list_distinct(categories)) AS category_id FROM standard_base)
WHERE category_id IN (SELECT category_id FROM category_top10)
