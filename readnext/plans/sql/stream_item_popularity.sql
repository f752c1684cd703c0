SELECT item_id, count(*) AS events, sum(strength)::BIGINT AS score, max(ts) AS last_ts
FROM valid_events
GROUP BY item_id
