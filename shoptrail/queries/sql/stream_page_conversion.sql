WITH moves AS (
    SELECT
        date,
        page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id, date) AS to_page
    FROM user_visit_action
    WHERE page_id BETWEEN 1 AND 7
)
SELECT
    date,
    from_page,
    count(*) AS view_count,
    count(*) FILTER (to_page = from_page + 1) AS transition_count,
    transition_count / view_count AS rate
FROM moves
WHERE from_page < 7
GROUP BY date, from_page
