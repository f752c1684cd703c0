SELECT
    count(DISTINCT user_id) FILTER (served) AS users,
    count(DISTINCT user_id) FILTER (NOT served) AS skipped_users,
    count(rank) AS hits,
    count(*) FILTER (served) AS actual,
    hits / nullif(actual, 0) AS recall
FROM (SELECT *, user_id IN (SELECT user_id FROM recommend_embedding) AS served FROM test_ratings)
LEFT JOIN recommend_embedding USING (user_id, item_id)
