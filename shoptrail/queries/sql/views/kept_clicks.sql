-- The clicks of unlisted users, up to the end of the 2-second slot in which they are blocked.
SELECT unlisted_clicks.*
FROM unlisted_clicks
JOIN ad_blacklist_feedback USING (user_id)
WHERE blocked_from IS NULL OR arrival_ms < epoch_ms(blocked_from::TIMESTAMP)
