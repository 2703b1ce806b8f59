WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id, ad_id ORDER BY ts) AS gap
    FROM unlisted_clicks
)
SELECT
    day,
    ad_id,
    count(*) AS click_count,
    count(*) FILTER (gap <= 10000 AND user_id <> '') AS double_count,
    click_count - double_count AS billable_count
FROM gaps
GROUP BY day, ad_id
