WITH heads AS (
    SELECT user_id, ranker, coalesce(list(item_id) FILTER (place <= 50), []) AS items
    FROM supplied_lists
    LEFT JOIN supplied_items USING (user_id, ranker)
    GROUP BY user_id, ranker
)
SELECT
    a.ranker AS ranker_a,
    b.ranker AS ranker_b,
    count(*) AS users,
    sum(len(list_intersect(a.items, b.items)))::BIGINT AS common,
    sum(len(a.items))::BIGINT - common AS only_a,
    sum(len(b.items))::BIGINT - common AS only_b
FROM heads a
JOIN heads b ON a.user_id = b.user_id AND a.ranker < b.ranker
GROUP BY a.ranker, b.ranker
