"""Reference implementations of selected corpus queries in DuckDB SQL, not optimized for scale."""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

URL_VERDICTS_SQL = f"""
WITH rules (host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
    coalesce(rules.verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), {_WORD_PATTERN_SQL}) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[place:place + 2], ' ')
        FOR place IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM texts
), entries AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON reachable.other = links.doc_id
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
    doc_id = min(other) AS kept
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
"""

REPEATED_WINDOW_REMOVAL_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN_SQL}) AS words FROM documents)
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, run IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
