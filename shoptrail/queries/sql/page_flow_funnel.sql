-- The pages of the flow rise, so a page of the same time always comes after the one before it.
WITH RECURSIVE reached AS (
    SELECT session_id, page_id, min(action_time) AS since
    FROM standard_base
    WHERE page_id = 1
    GROUP BY ALL
    UNION ALL
    SELECT session_id, later.page_id, min(action_time)
    FROM reached JOIN standard_base later USING (session_id)
    WHERE later.page_id = reached.page_id + 1 AND later.page_id <= 7 AND action_time >= since
    GROUP BY ALL
)
SELECT
    step::INT AS step,
    count(session_id) AS session_count,
    count(session_id) / nullif(max(count(session_id)) OVER (), 0) AS share
FROM generate_series(1, 7) steps (step)
LEFT JOIN reached ON page_id = step
GROUP BY step
