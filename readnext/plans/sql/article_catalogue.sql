SELECT item_id, seq, url, title, body, lang
FROM articles
WHERE event_type = 'CONTENT SHARED'
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY seq DESC) = 1
