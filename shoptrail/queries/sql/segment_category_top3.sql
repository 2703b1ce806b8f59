WITH counts AS (
    SELECT
        gender,
        (floor(age / 10) * 10)::INT AS age_band,
        category_id,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM (SELECT user_id, kind, unnest(categories) AS category_id FROM classified_visits)
    JOIN user_info USING (user_id)
    GROUP BY ALL
)
SELECT
    gender,
    age_band,
    row_number() OVER (
        PARTITION BY gender, age_band
        ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    )::INT AS rank,
    * EXCLUDE (gender, age_band)
FROM counts
QUALIFY rank <= 3
