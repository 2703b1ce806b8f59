WITH tallies AS (
    SELECT
        count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM dated_visits) AS bad_date,
        count(*) - (SELECT count(*) FROM timed_visits) AS bad_time,
        count(*) FILTER (date <> action_time[:10]) AS date_mismatch,
        count(*) FILTER (
            user_id IS NULL OR click_category_id IS NULL
            OR click_product_id IS NULL OR city_id IS NULL
        ) AS null_id,
        count(*) FILTER (
            list_count([
                search_keyword, nullif(click_category_id, -1)::VARCHAR,
                order_category_ids, pay_category_ids
            ]) > 1
        ) AS several_kinds,
        count(*) FILTER (
            NOT list_bool_and([
                regexp_full_match(ids, '[0-9]+(,[0-9]+)*')
                FOR ids IN [
                    order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
                ]
            ])
        ) AS bad_list,
        count(*) FILTER (
            user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info)
        ) AS unknown_user,
        count(*) FILTER (
            city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_info)
        ) AS unknown_city,
        count(*) FILTER (
            click_product_id > -1 AND click_product_id NOT IN (SELECT product_id FROM product_info)
        ) AS unknown_product
    FROM user_visit_action
)
SELECT rule, failed_rows, total_rows
FROM tallies
UNPIVOT (failed_rows FOR rule IN (COLUMNS(* EXCLUDE (total_rows))))
