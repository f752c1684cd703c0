-- The distinct items of each supplied list, placed by their first occurrence.
SELECT user_id, ranker, item_id, row_number() OVER (PARTITION BY user_id, ranker ORDER BY min(spot)) AS place
FROM (SELECT user_id, ranker, unnest(item_ids) AS item_id, generate_subscripts(item_ids, 1) AS spot FROM supplied_lists)
WHERE item_id IS NOT NULL
GROUP BY user_id, ranker, item_id
