WITH slotted AS (
    SELECT
        user_id,
        user_id IN (SELECT user_id FROM blocked_users) AS is_listed,
        (arrival_ms // 2000 + 1) * 2000 AS slot_end,
        count(*) OVER (PARTITION BY user_id, day, ad_id ORDER BY arrival_ms // 2000) AS so_far
    FROM ad_clicks
),
caught AS (
    SELECT user_id, min(slot_end) AS since
    FROM slotted
    WHERE so_far > 100 AND NOT is_listed
    GROUP BY ALL
)
SELECT
    user_id,
    count(*) FILTER (NOT is_listed AND (since IS NULL OR slot_end <= since)) AS kept_count,
    count(*) - kept_count AS dropped_count,
    strftime(epoch_ms(since), '%Y-%m-%d %H:%M:%S') AS blocked_from
FROM slotted
LEFT JOIN caught USING (user_id)
GROUP BY user_id, since
