-- Every record of the ad log with its fields and its status.
SELECT
    *,
    string_split(line, ',') AS fields,
    CASE
        WHEN coalesce(line, '') = '' THEN 'empty'
        WHEN len(fields) < 5 THEN 'too_few_fields'
        WHEN NOT regexp_full_match(fields[1], '[0-9]{1,13}') THEN 'bad_ts'
        WHEN fields[5] = '' THEN 'no_ad'
        ELSE 'ok'
    END AS status
FROM ads_log
