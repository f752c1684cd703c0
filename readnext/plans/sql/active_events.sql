SELECT *
FROM valid_events
WHERE user_id IN (SELECT user_id FROM user_activity WHERE is_active)
