SELECT
    item_id,
    count(*) FILTER (NOT is_test) AS train_ratings,
    count(*) FILTER (is_test) AS test_ratings,
    item_id IN (SELECT item_id FROM articles) AS logged
FROM prepare_ratings
ANTI JOIN article_catalogue USING (item_id)
GROUP BY item_id
