SELECT user_country, user_region, item_id, sum(strength)::BIGINT AS score
FROM valid_events
WHERE user_country IS NOT NULL AND user_region IS NOT NULL
GROUP BY user_country, user_region, item_id
