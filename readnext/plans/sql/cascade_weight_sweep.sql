WITH splits AS (
    SELECT (n // 121)::INT AS w1, (n // 11 % 11)::INT AS w2, (n % 11)::INT AS w3, 10 - w1 - w2 - w3 AS w4
    FROM range(1331) digits(n)
    WHERE w4 >= 0
),
truth AS (SELECT user_id, unnest(list_distinct(item_ids)) AS item_id FROM supplied_truth),
offered AS (
    SELECT *
    FROM cascade_candidates
    JOIN splits ON tier_place <= (
        CASE tier WHEN 'r1' THEN w1 WHEN 'r2' THEN w2 WHEN 'r3' THEN w3 WHEN 'r4' THEN w4 ELSE 10 END * tier_size + 9
    ) // 10
    QUALIFY row_number() OVER (PARTITION BY w1, w2, w3, user_id, item_id ORDER BY tier) = 1
),
served AS (
    SELECT *
    FROM offered
    QUALIFY row_number() OVER (PARTITION BY w1, w2, w3, user_id ORDER BY tier, tier_place) <= 50
),
totals AS (
    SELECT
        w1,
        w2,
        w3,
        w4,
        count(item_id) AS hits,
        (SELECT coalesce(sum(least(n, 50)), 0)::BIGINT FROM (SELECT count(*) AS n FROM truth GROUP BY user_id))
            AS denominator
    FROM splits
    LEFT JOIN (SELECT * FROM served SEMI JOIN truth USING (user_id, item_id)) USING (w1, w2, w3, w4)
    GROUP BY w1, w2, w3, w4
)
SELECT *, coalesce(hits / nullif(denominator, 0), 0) AS global_recall FROM totals
