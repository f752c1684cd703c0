SELECT
    ranker,
    user_id,
    len(list_intersect(list_distinct(l.item_ids), list_distinct(t.item_ids)))::INT AS hits,
    least(50, list_count(t.item_ids))::INT AS denominator,
    hits / denominator AS recall
FROM supplied_lists l
JOIN supplied_truth t USING (user_id)
WHERE l.item_ids IS NOT NULL AND list_count(t.item_ids) > 0
