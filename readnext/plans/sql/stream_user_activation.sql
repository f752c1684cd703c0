SELECT user_id, min(ts) AS first_ts, list(ts ORDER BY ts)[5] AS activated_ts
FROM (SELECT user_id, min(ts) AS ts FROM active_events GROUP BY user_id, item_id)
GROUP BY user_id
