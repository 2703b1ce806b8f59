WITH counts AS (
    SELECT date, keyword, count(DISTINCT session_id) AS session_count, count(*) AS search_count
    FROM searches
    GROUP BY ALL
)
SELECT
    date,
    row_number() OVER (
        PARTITION BY date ORDER BY session_count DESC, search_count DESC, keyword
    )::INT AS rank,
    * EXCLUDE (date)
FROM counts
QUALIFY rank <= 10
