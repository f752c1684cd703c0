SELECT user_id, dimension, avg(component) AS component
FROM (SELECT user_id, unnest(regexp_extract_all(lower(document), '[\p{L}\p{N}_]+')) AS token FROM user_documents)
JOIN word_components USING (token)
GROUP BY user_id, dimension
