SELECT
    user_id,
    item_id,
    dense_rank() OVER (ORDER BY user_id) - 1 AS row_no,
    dense_rank() OVER (ORDER BY item_id) - 1 AS col_no,
    rating
FROM train_ratings
