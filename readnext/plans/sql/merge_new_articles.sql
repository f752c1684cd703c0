WITH delivered AS (
    SELECT item_id, url, title, body, lang
    FROM ingest_article_files
    WHERE event_type = 'CONTENT SHARED'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_id DESC, record_no DESC) = 1
)
SELECT *, if(item_id IN (SELECT item_id FROM article_catalogue), 'replaced', 'inserted') AS change FROM delivered
UNION ALL
SELECT item_id, url, title, body, lang, 'unchanged' FROM article_catalogue ANTI JOIN delivered USING (item_id)
