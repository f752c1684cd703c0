WITH merged AS (
    SELECT
        user_id,
        count(item_id) AS strong_items,
        left(coalesce(string_agg(piece, '' ORDER BY item_id), ''), 999900) AS document
    FROM (SELECT DISTINCT user_id FROM train_ratings)
    LEFT JOIN (
        SELECT user_id, item_id, concat(' ', body) AS piece
        FROM strong_ratings
        LEFT JOIN article_catalogue USING (item_id)
    ) USING (user_id)
    GROUP BY user_id
)
SELECT user_id, strong_items, length(document)::INT AS chars, document FROM merged
