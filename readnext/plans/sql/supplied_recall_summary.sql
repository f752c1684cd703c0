SELECT
    ranker,
    count(*) AS users,
    sum(e.hits)::BIGINT AS hits,
    sum(e.denominator)::BIGINT AS denominator,
    sum(e.hits) / sum(e.denominator) AS global_recall,
    avg(recall) AS mean_recall,
    median(recall) AS median_recall,
    avg((recall >= 0.1)::INT) AS share_reached
FROM evaluate_supplied_lists e
GROUP BY ranker
