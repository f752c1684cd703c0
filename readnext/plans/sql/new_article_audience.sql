WITH texts AS (
    SELECT
        item_id,
        regexp_extract_all(lower(concat_ws(' ', url, title, url, title, body)), '[\p{L}\p{N}_]{2,}') AS words
    FROM merge_new_articles
    WHERE change = 'inserted'
),
kept AS (
    SELECT item_id, word, word || ' ' || lead(word) OVER (PARTITION BY item_id ORDER BY place) AS pair
    FROM (SELECT item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WHERE word NOT IN (SELECT word FROM stop_words WHERE lang IN ('en', 'pt'))
),
new_vectors AS (
    SELECT item_id, term, sum(idf) / sqrt(sum(sum(idf) ^ 2) OVER (PARTITION BY item_id)) AS weight
    FROM (SELECT item_id, unnest([word, pair]) AS term FROM kept)
    JOIN tfidf_vocabulary USING (term)
    GROUP BY item_id, term
),
unit AS (
    SELECT user_id, term, weight / sqrt(sum(weight ^ 2) OVER (PARTITION BY user_id)) AS weight
    FROM tfidf_user_profiles
),
scored AS (
    SELECT item_id, user_id, sum(a.weight * u.weight) AS score
    FROM new_vectors a
    JOIN unit u USING (term)
    GROUP BY item_id, user_id
)
SELECT
    item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(score, 9) DESC, user_id)::INT AS rank,
    user_id,
    score
FROM scored
QUALIFY rank <= 50
