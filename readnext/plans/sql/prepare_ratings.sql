SELECT
    user_id,
    item_id,
    strength,
    log2(1 + strength) AS rating,
    row_number() OVER (PARTITION BY user_id ORDER BY md5(concat_ws(':', 20, user_id, item_id)), item_id)
        <= (20 * count(*) OVER (PARTITION BY user_id) + 50) // 100 AS is_test
FROM (SELECT user_id, item_id, sum(strength)::BIGINT AS strength FROM active_events GROUP BY user_id, item_id)
