WITH counted AS (
    SELECT
        term,
        count(*) AS article_count,
        sum(occurrences)::BIGINT AS occurrences,
        (SELECT count(*) FROM article_catalogue) AS n
    FROM article_terms
    GROUP BY term
),
kept AS (
    SELECT *
    FROM counted
    WHERE 1000 * article_count >= 3 * n AND 2 * article_count <= n
    ORDER BY occurrences DESC, term
    LIMIT 4000
)
SELECT
    term,
    (row_number() OVER (ORDER BY term) - 1)::INT AS slot,
    article_count,
    occurrences,
    ln((1 + n) / (1 + article_count)) + 1 AS idf
FROM kept
