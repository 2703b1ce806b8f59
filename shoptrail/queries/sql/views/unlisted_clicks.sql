-- The clicks of the users who are not on the blacklist.
SELECT * FROM ad_clicks ANTI JOIN blocked_users USING (user_id)
