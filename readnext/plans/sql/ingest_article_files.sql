WITH records AS (
    SELECT file_id, (generate_subscripts(texts, 1) - 1)::INT AS record_no, unnest(texts) AS record
    FROM (
        SELECT
            file_id,
            '(?:"(?:[^"]|"")*"?)?[^,\n]*' AS field,
            list_filter(
                list_transform(
                    regexp_extract_all(csv_text, field || '(?:,' || field || ')*\n?'),
                    lambda line: regexp_replace(line, '\r?\n\z', '')
                ),
                lambda line: line <> ''
            ) AS texts
        FROM article_files
    )
),
split AS (
    SELECT
        file_id,
        record_no,
        CASE WHEN regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda cell: nullif(if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell), '')
        ) END AS cells
    FROM records
),
bound AS (
    SELECT
        file_id,
        record_no,
        len(cells) = len(header) AS lined_up,
        cells[list_position(header, 'timestamp')] AS ts,
        cells[list_position(header, 'eventType')] AS event_type,
        cells[list_position(header, 'contentId')] AS item_id,
        cells[list_position(header, 'authorPersonId')] AS author_id,
        cells[list_position(header, 'authorSessionId')] AS author_session_id,
        cells[list_position(header, 'url')] AS url,
        cells[list_position(header, 'title')] AS title,
        cells[list_position(header, 'text')] AS body,
        cells[list_position(header, 'lang')] AS lang
    FROM split
    LEFT JOIN (SELECT file_id, cells AS header FROM split WHERE record_no = 0) USING (file_id)
    WHERE record_no > 0
),
typed AS (
    SELECT * REPLACE (
        if(regexp_full_match(ts, '-?[0-9]+'), try_cast(ts AS BIGINT), NULL) AS ts,
        if(regexp_full_match(item_id, '-?[0-9]+'), try_cast(item_id AS BIGINT), NULL) AS item_id,
        if(regexp_full_match(author_id, '-?[0-9]+'), try_cast(author_id AS BIGINT), NULL) AS author_id,
        if(regexp_full_match(author_session_id, '-?[0-9]+'), try_cast(author_session_id AS BIGINT), NULL)
            AS author_session_id
    )
    FROM bound
)
SELECT
    file_id,
    record_no,
    CASE
        WHEN lined_up IS NOT TRUE THEN 'shape'
        WHEN list_count([ts, item_id, author_id, author_session_id]) < 4 THEN 'number'
        ELSE 'ok'
    END AS status,
    if(status = 'ok', ts, NULL) AS ts,
    if(status = 'ok', event_type, NULL) AS event_type,
    if(status = 'ok', item_id, NULL) AS item_id,
    if(status = 'ok', author_id, NULL) AS author_id,
    if(status = 'ok', author_session_id, NULL) AS author_session_id,
    if(status = 'ok', url, NULL) AS url,
    if(status = 'ok', title, NULL) AS title,
    if(status = 'ok', body, NULL) AS body,
    if(status = 'ok', lang, NULL) AS lang
FROM typed
