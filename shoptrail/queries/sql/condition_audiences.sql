WITH audience AS (
    SELECT condition_id, session_id, user_id
    FROM requested_visits
    WHERE (wanted_professionals = [] OR list_contains(wanted_professionals, professional))
        AND (wanted_genders = [] OR list_contains(wanted_genders, gender))
        AND (wanted_cities = [] OR list_contains(wanted_cities, city_id::VARCHAR))
        AND (wanted_categories = [] OR list_has_any(wanted_categories, categories))
        AND (
            wanted_keywords = []
            OR list_bool_or([contains(search_keyword, word) FOR word IN wanted_keywords])
        )
)
SELECT
    condition_id,
    count(session_id) AS action_count,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT user_id) AS user_count
FROM report_conditions
LEFT JOIN audience USING (condition_id)
GROUP BY ALL
