SELECT *, list_position(['VIEW', 'LIKE', 'BOOKMARK', 'FOLLOW', 'COMMENT CREATED'], event_type) AS strength
FROM interactions
WHERE strength IS NOT NULL
