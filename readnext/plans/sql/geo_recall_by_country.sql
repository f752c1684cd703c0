SELECT
    coalesce(l.user_country, '0') AS user_country,
    count(*) AS users,
    sum(g.denominator)::BIGINT AS denominator,
    sum(g.hits)::BIGINT AS geo_hits,
    sum(p.hits)::BIGINT AS popular_hits,
    sum(g.hits) / sum(g.denominator) AS geo_recall,
    sum(p.hits) / sum(g.denominator) AS popular_recall
FROM evaluate_geo g
JOIN evaluate_popular p USING (user_id)
JOIN user_locations l USING (user_id)
GROUP BY 1
