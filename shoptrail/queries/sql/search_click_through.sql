WITH clicks AS (SELECT session_id, action_time FROM user_visit_action WHERE click_product_id > -1),
outcomes AS (
    SELECT
        this.keyword,
        click.action_time <= coalesce(following.action_time, click.action_time) AS is_clicked
    FROM searches this
    ASOF LEFT JOIN searches following
        ON following.session_id = this.session_id AND following.action_time > this.action_time
    ASOF LEFT JOIN clicks click
        ON click.session_id = this.session_id AND click.action_time > this.action_time
)
SELECT
    keyword,
    count(*) AS search_count,
    count(*) FILTER (is_clicked) AS clicked_count,
    clicked_count / search_count AS click_rate
FROM outcomes
GROUP BY keyword
