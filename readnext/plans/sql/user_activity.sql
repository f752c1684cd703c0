SELECT user_id, count(DISTINCT item_id) AS items, count(*) AS events, items >= 5 AS is_active
FROM valid_events
GROUP BY user_id
