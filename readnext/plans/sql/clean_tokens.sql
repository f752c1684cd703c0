WITH texts AS (
    SELECT
        item_id,
        if(lang = 'en', 'en', 'pt') AS lang,
        regexp_extract_all(lower(concat_ws(' ', title, body)), '[\p{L}\p{N}_]+') AS words
    FROM article_catalogue
)
SELECT item_id, place, word AS token
FROM (SELECT item_id, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
ANTI JOIN stop_words USING (lang, word)
