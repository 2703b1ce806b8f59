WITH numbered AS (
    SELECT
        page_id,
        row_number() OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS place,
        count(*) OVER (PARTITION BY session_id) AS session_rows
    FROM user_visit_action
)
SELECT
    page_id,
    count(*) AS view_count,
    count(*) FILTER (place = 1) AS entry_count,
    count(*) FILTER (place = session_rows) AS exit_count,
    count(*) FILTER (session_rows = 1) AS bounce_count,
    bounce_count / nullif(entry_count, 0) AS bounce_rate
FROM numbered
GROUP BY page_id
