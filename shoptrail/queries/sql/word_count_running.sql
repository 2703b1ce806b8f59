SELECT word, count(*) AS word_count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\v\f\r]+')) AS word FROM text_lines)
GROUP BY ALL
