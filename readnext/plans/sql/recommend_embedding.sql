WITH readers AS (
    SELECT user_id, list(component ORDER BY dimension) AS vector
    FROM user_embeddings
    GROUP BY user_id
    HAVING bool_or(component <> 0)
),
pages AS (
    SELECT item_id, list(component ORDER BY dimension) AS vector
    FROM article_embeddings
    GROUP BY item_id
    HAVING bool_or(component <> 0)
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, item_id)::INT AS rank,
    item_id,
    score
FROM (SELECT user_id, item_id, list_cosine_similarity(r.vector, p.vector) AS score FROM readers r JOIN pages p ON true)
QUALIFY rank <= 100
