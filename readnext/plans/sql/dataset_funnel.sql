SELECT
    (SELECT count(*) FROM valid_events) AS events,
    (SELECT count(*) FROM interactions) - (SELECT count(*) FROM valid_events) AS rejected,
    (SELECT count(*) FROM user_activity) AS users,
    (SELECT count(*) FROM user_activity WHERE is_active) AS active_users,
    (SELECT count(*) FROM active_events) AS active_events,
    (SELECT count(*) FROM prepare_ratings) AS pairs,
    (SELECT count(*) FROM train_ratings) AS train_pairs,
    (SELECT count(*) FROM test_ratings) AS test_pairs
