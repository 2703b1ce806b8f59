WITH RECURSIVE present AS (
    SELECT DISTINCT user_id, ad_id, city, ts // 1000 AS moment FROM ad_clicks WHERE user_id <> ''
),
links AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS other
    FROM present a JOIN present b USING (ad_id, city, moment)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL
    HAVING count(*) >= 3
),
labels (user_id, label) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, user_id FROM links
    UNION ALL
    SELECT links.other, min(labels.label)
    FROM labels
    JOIN links USING (user_id)
    JOIN recurring.labels known ON known.user_id = links.other
    WHERE labels.label < known.label
    GROUP BY ALL
)
SELECT
    labels.user_id,
    label AS ring_id,
    count(*) OVER ring AS ring_size,
    count(blocked_users.user_id) OVER ring AS listed_count
FROM labels
LEFT JOIN blocked_users ON blocked_users.user_id = labels.user_id
WINDOW ring AS (PARTITION BY label)
