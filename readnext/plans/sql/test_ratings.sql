SELECT user_id, item_id, rating FROM prepare_ratings WHERE is_test
