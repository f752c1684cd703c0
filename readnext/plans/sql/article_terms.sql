WITH texts AS (
    SELECT
        item_id,
        regexp_extract_all(lower(concat_ws(' ', url, title, url, title, body)), '[\p{L}\p{N}_]{2,}') AS words
    FROM article_catalogue
),
kept AS (
    SELECT item_id, word, word || ' ' || lead(word) OVER (PARTITION BY item_id ORDER BY place) AS pair
    FROM (SELECT item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WHERE word NOT IN (SELECT word FROM stop_words WHERE lang IN ('en', 'pt'))
)
SELECT item_id, term, count(*) AS occurrences
FROM (SELECT item_id, unnest([word, pair]) AS term FROM kept)
WHERE term IS NOT NULL
GROUP BY item_id, term
