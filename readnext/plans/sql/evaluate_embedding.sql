SELECT
    user_id,
    coalesce(listed, []) AS predicted,
    actual,
    len(list_intersect(predicted, actual))::INT AS hits,
    least(50, len(actual))::INT AS denominator,
    hits / denominator AS recall
FROM (SELECT user_id, list(item_id ORDER BY item_id) AS actual FROM test_ratings GROUP BY user_id)
LEFT JOIN (
    SELECT user_id, list(item_id ORDER BY rank) AS listed FROM recommend_embedding WHERE rank <= 50 GROUP BY user_id
) USING (user_id)
