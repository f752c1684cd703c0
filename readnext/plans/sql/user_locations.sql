SELECT
    user_id,
    arg_max(user_country, seq) FILTER (user_country IS NOT NULL) AS user_country,
    arg_max(user_region, seq) FILTER (user_region IS NOT NULL) AS user_region
FROM valid_events
GROUP BY user_id
