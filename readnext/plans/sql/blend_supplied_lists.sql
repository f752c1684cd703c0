WITH tiered AS (
    SELECT *, if(count(*) OVER (PARTITION BY user_id, item_id) = 2, 'both', ranker) AS tier
    FROM supplied_items
    WHERE ranker IN ('r1', 'r2') AND place <= 100
),
offered AS (
    SELECT *
    FROM tiered
    WHERE NOT (tier = 'both' AND ranker = 'r2')
    QUALIFY tier = 'both'
        OR row_number() OVER (PARTITION BY user_id, tier ORDER BY place)
            <= (count(*) OVER (PARTITION BY user_id, tier) + 1) // 2
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY tier, place)::INT AS rank, item_id, tier
FROM offered
QUALIFY rank <= 50
