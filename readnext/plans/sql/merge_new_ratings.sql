WITH all_events AS (
    SELECT user_id, item_id, strength, false AS is_new FROM valid_events
    UNION ALL
    SELECT user_id, item_id, list_position(['VIEW', 'LIKE', 'BOOKMARK', 'FOLLOW', 'COMMENT CREATED'], event_type), true
    FROM ingest_interaction_files
    WHERE status = 'ok'
),
pairs AS (
    SELECT user_id, item_id, sum(strength)::BIGINT AS strength, bool_or(is_new) AS touched
    FROM all_events
    GROUP BY user_id, item_id
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
)
SELECT
    user_id,
    item_id,
    p.strength,
    log2(1 + p.strength) AS rating,
    CASE WHEN earlier.strength IS NULL THEN 'inserted' WHEN touched THEN 'updated' ELSE 'unchanged' END AS change
FROM pairs p
LEFT JOIN prepare_ratings earlier USING (user_id, item_id)
