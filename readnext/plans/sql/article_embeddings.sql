SELECT item_id, dimension, avg(component) AS component
FROM clean_tokens
JOIN word_components USING (token)
WHERE item_id IN (SELECT item_id FROM article_catalogue WHERE lang IN ('en', 'pt'))
GROUP BY item_id, dimension
