SELECT seq, user_id, item_id, strength FROM valid_events
