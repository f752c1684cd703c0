SELECT user_id, seq, ts, event_type, item_id, session_id, user_agent, user_region, user_country
FROM active_events
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) = 1
