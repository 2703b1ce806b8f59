-- The visits that meet the standard condition, once for each account row.
SELECT v.*
FROM classified_visits v
JOIN user_info u USING (user_id)
WHERE v.date BETWEEN '2019-07-15' AND '2019-07-29' AND u.age BETWEEN 20 AND 50
