SELECT
    user_id,
    count(*) FILTER (lang = 'en') AS en_items,
    count(*) FILTER (lang = 'pt') AS pt_items,
    en_items / nullif(en_items + pt_items, 0) AS preference
FROM train_ratings
LEFT JOIN article_catalogue USING (item_id)
GROUP BY user_id
