SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank, item_id, score
FROM (SELECT user_id, item_id, score FROM user_activity JOIN item_popularity ON is_active)
ANTI JOIN train_ratings USING (user_id, item_id)
QUALIFY rank <= 50
