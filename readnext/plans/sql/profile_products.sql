-- The cosine of every profile and article that share a term.
WITH unit AS (
    SELECT user_id, term, weight / sqrt(sum(weight ^ 2) OVER (PARTITION BY user_id)) AS weight
    FROM tfidf_user_profiles
)
SELECT user_id, item_id, sum(u.weight * a.weight) AS score
FROM unit u
JOIN tfidf_article_vectors a USING (term)
GROUP BY user_id, item_id
