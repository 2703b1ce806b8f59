-- The searches, with their keyword trimmed and its ASCII letters in lower case.
SELECT
    date,
    session_id,
    action_time,
    translate(
        trim(search_keyword, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS keyword
FROM user_visit_action
WHERE keyword <> ''
