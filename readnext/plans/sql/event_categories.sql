SELECT
    seq,
    unnest(['time', 'agent', 'region', 'country']) AS feature,
    unnest([
        ((ts % 10000000 + 10000000) % 10000000 // 1000000)::VARCHAR,
        split_part(coalesce(user_agent, '0'), ' ', 1),
        coalesce(user_region, '0'),
        coalesce(user_country, '0')
    ]) AS category
FROM active_events
