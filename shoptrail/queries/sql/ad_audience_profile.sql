WITH accounts AS (
    SELECT
        user_id::VARCHAR AS user_id,
        min(gender) AS gender,
        (floor(max(age) / 10) * 10)::INT AS age_band
    FROM user_info
    GROUP BY 1
)
SELECT
    ad_id,
    gender,
    age_band,
    count(*) AS click_count,
    count(DISTINCT user_id) AS user_count,
    count(*) / sum(count(*)) OVER (PARTITION BY ad_id) AS share
FROM unlisted_clicks
LEFT JOIN accounts USING (user_id)
GROUP BY ad_id, gender, age_band
