WITH best AS (
    SELECT user_id, item_id, max(score) AS score
    FROM (
        SELECT user_id, unnest(item_ids) AS item_id, unnest(scores) AS score
        FROM supplied_scores
        JOIN score_batches USING (batch_id)
    )
    WHERE item_id IS NOT NULL AND NOT isnan(score)
    GROUP BY user_id, item_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id DESC)::INT AS rank, item_id, score
FROM best
QUALIFY rank <= 50
