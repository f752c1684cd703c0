SELECT 'en' AS lang, coalesce(sum(en_items), 0)::BIGINT AS train_pairs FROM language_preference
UNION ALL
SELECT 'pt', coalesce(sum(pt_items), 0)::BIGINT FROM language_preference
