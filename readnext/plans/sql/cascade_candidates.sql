-- Each listed item in its tier, with its place in the tier and the tier's size. Tier names sort in tier order.
WITH listed AS (
    SELECT
        *,
        list(ranker) OVER (PARTITION BY user_id, item_id) AS holders,
        bool_or(ranker = 'r2') OVER (PARTITION BY user_id) AS has_content
    FROM supplied_items
    WHERE ranker IN ('r1', 'r2', 'r3', 'r4') AND place <= 50
),
tiered AS (
    SELECT
        *,
        CASE
            WHEN list_has_all(holders, ['r1', 'r3', 'r4']) AND (len(holders) = 4 OR NOT has_content) THEN 'all'
            WHEN list_has_all(holders, ['r1', 'r3']) THEN 'pair'
            ELSE ranker
        END AS tier
    FROM listed
)
SELECT
    user_id,
    item_id,
    tier,
    row_number() OVER (PARTITION BY user_id, tier ORDER BY place) AS tier_place,
    count(*) OVER (PARTITION BY user_id, tier) AS tier_size
FROM tiered
WHERE ranker IN (tier, 'r1')
