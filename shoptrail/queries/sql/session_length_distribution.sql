WITH sessions AS (
    SELECT max(moment) - min(moment) AS seconds, count(*) AS actions
    FROM timed_visits JOIN user_info USING (user_id)
    WHERE date BETWEEN '2019-07-15' AND '2019-07-29' AND age BETWEEN 20 AND 50
    GROUP BY session_id
),
bands AS (
    SELECT *, lead(band_start) OVER (PARTITION BY measure ORDER BY band_start) AS band_end
    FROM (
        SELECT 'seconds' AS measure, unnest([0, 1, 10, 60, 300, 1800])::BIGINT AS band_start
        UNION ALL
        SELECT 'actions', unnest([1, 2, 4, 10, 30])
    )
)
SELECT
    bands.measure,
    band_start,
    count(amount) AS session_count,
    count(amount) / nullif((SELECT count(*) FROM sessions), 0) AS share
FROM bands
LEFT JOIN (FROM sessions UNPIVOT (amount FOR measure IN (seconds, actions))) measured
    ON measured.measure = bands.measure
    AND amount >= band_start
    AND (amount < band_end OR band_end IS NULL)
GROUP BY bands.measure, band_start
