-- Every word with the starts of its three latest 4-second steps, and its microseconds since each.
SELECT
    word,
    strftime(make_timestamp(start), '%Y-%m-%d %H:%M:%S') AS window_start,
    arrival - start AS age
FROM (
    SELECT word, arrival, (arrival // 4000000 - unnest([0, 1, 2])) * 4000000 AS start
    FROM (
        SELECT
            epoch_us(arrival_time) AS arrival,
            unnest(regexp_extract_all(line, '[A-Za-z0-9_]+')) AS word
        FROM text_lines
    )
)
