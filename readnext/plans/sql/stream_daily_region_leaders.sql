SELECT
    event_day,
    user_country,
    user_region,
    row_number() OVER (PARTITION BY event_day, user_country, user_region ORDER BY sum(strength) DESC, item_id)::INT
        AS rank,
    item_id,
    sum(strength)::BIGINT AS score
FROM (SELECT *, DATE '1970-01-01' + floor(ts / 86400)::INT AS event_day FROM valid_events)
WHERE user_country IS NOT NULL AND user_region IS NOT NULL
GROUP BY event_day, user_country, user_region, item_id
QUALIFY rank <= 50
