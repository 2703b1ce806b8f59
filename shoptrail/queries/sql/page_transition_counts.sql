WITH moves AS (
    SELECT
        session_id,
        page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM user_visit_action
)
SELECT
    from_page,
    to_page,
    count(*) AS transition_count,
    count(DISTINCT session_id) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM moves
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
