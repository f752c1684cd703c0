-- Every article with a vector, ranked for every user with a profile.
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(coalesce(p.score, 0), 9) DESC, item_id) AS rank,
    item_id,
    coalesce(p.score, 0) AS score
FROM (SELECT DISTINCT user_id FROM tfidf_user_profiles)
JOIN (SELECT DISTINCT item_id FROM tfidf_article_vectors) ON true
LEFT JOIN profile_products p USING (user_id, item_id)
