WITH numbered AS (
    SELECT session_id, page_id, row_number() OVER in_order AS place
    FROM user_visit_action
    WINDOW in_order AS (PARTITION BY session_id ORDER BY action_time, page_id)
),
stops AS (
    SELECT * FROM numbered
    QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY session_id ORDER BY place)
),
passages AS (
    SELECT
        session_id,
        page_id AS first_page,
        lead(page_id, 1) OVER in_order AS second_page,
        lead(page_id, 2) OVER in_order AS third_page
    FROM stops
    WINDOW in_order AS (PARTITION BY session_id ORDER BY place)
)
SELECT
    row_number() OVER (ORDER BY count(*) DESC, first_page, second_page, third_page)::INT AS rank,
    first_page,
    second_page,
    third_page,
    count(*) AS path_count,
    count(DISTINCT session_id) AS session_count
FROM passages
WHERE third_page IS NOT NULL
GROUP BY first_page, second_page, third_page
QUALIFY rank <= 100
