SELECT user_id, item_id, strength, rating FROM prepare_ratings
