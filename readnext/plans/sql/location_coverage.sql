SELECT
    count(*) AS test_rows,
    count(*) FILTER (l.user_id IS NULL) AS absent,
    count(user_region) AS with_region,
    count(user_country) FILTER (user_region IS NULL) AS country_only,
    count(l.user_id) FILTER (user_region IS NULL AND user_country IS NULL) AS unplaced
FROM test_ratings t
LEFT JOIN user_locations l ON l.user_id = t.user_id
