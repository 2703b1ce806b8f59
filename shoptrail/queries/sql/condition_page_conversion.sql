WITH moves AS (
    SELECT
        condition_id,
        ',' || array_to_string(flow, ',') || ',' AS written_flow,
        page_id AS from_page,
        lead(page_id) OVER (
            PARTITION BY condition_id, session_id ORDER BY action_time, page_id
        ) AS to_page,
        count(*) OVER (PARTITION BY condition_id, page_id) AS view_count
    FROM requested_visits
    WHERE list_contains(flow, page_id::VARCHAR)
)
SELECT
    condition_id,
    from_page,
    to_page,
    count(*) AS transition_count,
    view_count,
    transition_count / view_count AS rate
FROM moves
WHERE contains(written_flow, ',' || from_page || ',' || to_page || ',')
GROUP BY condition_id, from_page, to_page, view_count
