WITH records AS (
    SELECT DISTINCT file_id, line_no, line_text AS record FROM interaction_lines
),
split AS (
    SELECT
        file_id,
        line_no,
        CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda cell: nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
        ) END AS cells
    FROM records
),
bound AS (
    SELECT
        file_id,
        line_no,
        len(cells) = len(header) AS lined_up,
        cells[list_position(header, 'timestamp')] AS ts,
        cells[list_position(header, 'eventType')] AS event_type,
        cells[list_position(header, 'contentId')] AS item_id,
        cells[list_position(header, 'personId')] AS user_id,
        cells[list_position(header, 'sessionId')] AS session_id,
        cells[list_position(header, 'userAgent')] AS user_agent,
        cells[list_position(header, 'userRegion')] AS user_region,
        cells[list_position(header, 'userCountry')] AS user_country
    FROM split
    LEFT JOIN (SELECT file_id, cells AS header FROM split WHERE line_no = 1) USING (file_id)
    WHERE line_no > 1
),
typed AS (
    SELECT * REPLACE (
        if(regexp_full_match(ts, '-?[0-9]+'), try_cast(ts AS BIGINT), NULL) AS ts,
        if(regexp_full_match(item_id, '-?[0-9]+'), try_cast(item_id AS BIGINT), NULL) AS item_id,
        if(regexp_full_match(user_id, '-?[0-9]+'), try_cast(user_id AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(session_id, '-?[0-9]+'), try_cast(session_id AS BIGINT), NULL) AS session_id
    )
    FROM bound
)
SELECT
    file_id,
    line_no,
    CASE
        WHEN lined_up IS NOT TRUE THEN 'shape'
        WHEN list_count([ts, item_id, user_id, session_id]) < 4 THEN 'number'
        WHEN (event_type IN ('VIEW', 'LIKE', 'BOOKMARK', 'FOLLOW', 'COMMENT CREATED')) IS NOT TRUE THEN 'type'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', ts, NULL) AS ts,
    if(status = 'ok', event_type, NULL) AS event_type,
    if(status = 'ok', item_id, NULL) AS item_id,
    if(status = 'ok', user_id, NULL) AS user_id,
    if(status = 'ok', session_id, NULL) AS session_id,
    if(status = 'ok', user_agent, NULL) AS user_agent,
    if(status = 'ok', user_region, NULL) AS user_region,
    if(status = 'ok', user_country, NULL) AS user_country
FROM typed
