SELECT user_id, is_test, list(item_id ORDER BY item_id) AS item_ids, list(round(rating, 6) ORDER BY item_id) AS ratings
FROM prepare_ratings
GROUP BY user_id, is_test
