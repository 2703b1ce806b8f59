SELECT window_start, word, count(*) AS word_count
FROM windowed_words
WHERE age < 6000000
GROUP BY ALL
