WITH loaded AS (
    SELECT *, if(arrival_ms < epoch_ms(TIMESTAMP '2019-07-25 12:00:00'), 1, 2) AS load_id
    FROM ad_clicks
)
SELECT
    day,
    area,
    ad_id,
    count(*) AS click_count,
    min(load_id) AS first_load,
    max(load_id) AS last_load
FROM loaded
GROUP BY ALL
