SELECT
    file_id,
    count(*) FILTER (status = 'ok') AS accepted,
    coalesce(sum(list_position(['VIEW', 'LIKE', 'BOOKMARK', 'FOLLOW', 'COMMENT CREATED'], event_type)), 0)::BIGINT
        AS strength,
    count(*) FILTER (status = 'shape') AS bad_shape,
    count(*) FILTER (status = 'number') AS bad_number,
    count(*) FILTER (status = 'type') AS bad_type
FROM ingest_interaction_files
GROUP BY file_id
