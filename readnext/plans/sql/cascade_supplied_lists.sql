WITH offered AS (
    SELECT *, CASE tier WHEN 'r1' THEN 5 WHEN 'r2' THEN 2 WHEN 'r3' THEN 3 WHEN 'r4' THEN 0 ELSE 10 END AS weight
    FROM cascade_candidates
    WHERE tier_place <= (weight * tier_size + 9) // 10
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY tier) = 1
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY tier, tier_place)::INT AS rank, item_id, tier
FROM offered
QUALIFY rank <= 50
