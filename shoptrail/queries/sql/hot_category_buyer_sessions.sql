SELECT
    category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INT AS rank,
    session_id,
    count(*) AS action_count
FROM hot_category_actions
WHERE kind <> 'click'
GROUP BY category_id, session_id
QUALIFY rank <= 10
