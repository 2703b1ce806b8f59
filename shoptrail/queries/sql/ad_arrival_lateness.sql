WITH delays AS (
    SELECT
        strftime(epoch_ms(arrival_ms), '%Y-%m-%d') AS arrival_day,
        arrival_ms - ts AS delay,
        CASE
            WHEN delay < 0 THEN 'early'
            WHEN delay < 2000 THEN 'under_2s'
            WHEN delay < 60000 THEN 'under_1m'
            WHEN delay < 3600000 THEN 'under_1h'
            WHEN delay < 86400000 THEN 'under_1d'
            ELSE 'later'
        END AS band
    FROM ad_clicks
)
SELECT
    arrival_day,
    band,
    count(*) AS click_count,
    max(delay) AS max_delay_ms,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_day) AS share
FROM delays
GROUP BY arrival_day, band
