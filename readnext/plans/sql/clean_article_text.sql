SELECT item_id, lang, coalesce(string_agg(token, ' ' ORDER BY place), '') AS clean_text, count(token)::INT AS tokens
FROM article_catalogue
LEFT JOIN clean_tokens USING (item_id)
GROUP BY item_id, lang
