-- The training ratings, split again as all ratings were.
SELECT
    *,
    row_number() OVER (PARTITION BY user_id ORDER BY md5(concat_ws(':', 20, user_id, item_id)), item_id)
        <= (20 * count(*) OVER (PARTITION BY user_id) + 50) // 100 AS is_validation
FROM train_ratings
