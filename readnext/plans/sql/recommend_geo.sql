WITH located AS (SELECT * FROM user_locations SEMI JOIN train_ratings USING (user_id)),
region_rows AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place
    FROM (SELECT user_id, item_id, score FROM located JOIN geo_popularity USING (user_region))
    ANTI JOIN train_ratings USING (user_id, item_id)
),
after_region AS (
    SELECT user_id, item_id, 1 AS step, 'region' AS tier, max(score) AS score
    FROM region_rows c
    WHERE place <= 50
    GROUP BY user_id, item_id
),
country_rows AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place
    FROM (SELECT user_id, item_id, score FROM located JOIN geo_popularity USING (user_country))
    ANTI JOIN train_ratings USING (user_id, item_id)
    ANTI JOIN after_region USING (user_id, item_id)
),
after_country AS (
    SELECT user_id, item_id, 2 AS step, 'country' AS tier, max(score) AS score
    FROM country_rows c
    WHERE place <= 50 - (SELECT count(*) FROM after_region p WHERE p.user_id = c.user_id)
    GROUP BY user_id, item_id
    UNION ALL
    SELECT * FROM after_region
),
global_rows AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place
    FROM (SELECT user_id, item_id, score FROM located JOIN item_popularity ON true)
    ANTI JOIN train_ratings USING (user_id, item_id)
    ANTI JOIN after_country USING (user_id, item_id)
),
after_global AS (
    SELECT user_id, item_id, 3 AS step, 'global' AS tier, max(score) AS score
    FROM global_rows c
    WHERE place <= 50 - (SELECT count(*) FROM after_country p WHERE p.user_id = c.user_id)
    GROUP BY user_id, item_id
    UNION ALL
    SELECT * FROM after_country
)
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY step, score DESC, item_id)::INT AS rank,
    item_id,
    tier,
    score
FROM after_global
