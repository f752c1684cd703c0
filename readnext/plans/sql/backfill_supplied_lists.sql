WITH offered AS (
    SELECT ranker, user_id, item_id, 'supplied' AS tier, place FROM supplied_items
    UNION ALL
    SELECT ranker, user_id, item_id, 'global', rank FROM supplied_lists JOIN item_popularity ON true
),
unseen AS (
    SELECT *
    FROM offered
    ANTI JOIN train_ratings USING (user_id, item_id)
    QUALIFY row_number() OVER (PARTITION BY ranker, user_id, item_id ORDER BY tier DESC) = 1
)
SELECT
    ranker,
    user_id,
    row_number() OVER (PARTITION BY ranker, user_id ORDER BY tier DESC, place)::INT AS rank,
    item_id,
    tier
FROM unseen
QUALIFY rank <= 50
