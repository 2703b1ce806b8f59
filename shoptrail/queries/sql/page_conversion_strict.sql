WITH moves AS (
    SELECT
        page_id,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
    FROM standard_base
)
SELECT
    from_page,
    from_page + 1 AS to_page,
    count(*) FILTER (next_page = from_page + 1) AS transition_count,
    count(page_id) AS view_count,
    transition_count / nullif(view_count, 0) AS rate
FROM generate_series(1, 6) steps (from_page)
LEFT JOIN moves ON page_id = from_page
GROUP BY from_page
