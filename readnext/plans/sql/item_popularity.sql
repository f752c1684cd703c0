SELECT item_id, sum(strength)::BIGINT AS score, row_number() OVER (ORDER BY sum(strength) DESC, item_id) AS rank
FROM valid_events
GROUP BY item_id
