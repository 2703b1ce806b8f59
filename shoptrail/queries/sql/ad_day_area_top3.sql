-- The three most clicked ads per day and area.
SELECT
    day,
    area,
    row_number() OVER (PARTITION BY day, area ORDER BY count(*) DESC, ad_id)::INT AS rank,
    ad_id,
    count(*) AS click_count
FROM unlisted_clicks
GROUP BY day, area, ad_id
QUALIFY rank <= 3
