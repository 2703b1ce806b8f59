-- Each saved request with the visits and accounts within its dates and ages.
SELECT
    v.*,
    u.professional,
    u.gender,
    c.condition_id,
    regexp_extract_all(coalesce(c.professionals, ''), '[^,]+') AS wanted_professionals,
    regexp_extract_all(coalesce(c.gender, ''), '[^,]+') AS wanted_genders,
    regexp_extract_all(coalesce(c.city, ''), '[^,]+') AS wanted_cities,
    regexp_extract_all(coalesce(c.keywords, ''), '[^,]+') AS wanted_keywords,
    regexp_extract_all(coalesce(c.category_ids, ''), '[^,]+') AS wanted_categories,
    regexp_extract_all(coalesce(c.target_page_flow, ''), '[^,]+') AS flow
FROM classified_visits v
JOIN user_info u USING (user_id)
JOIN report_conditions c
    ON (coalesce(c.start_date, '') = '' OR v.date >= c.start_date)
    AND (coalesce(c.end_date, '') = '' OR v.date <= c.end_date)
    AND (coalesce(c.start_age, 0) <= 0 OR u.age >= c.start_age)
    AND (coalesce(c.end_age, 0) <= 0 OR u.age <= c.end_age)
