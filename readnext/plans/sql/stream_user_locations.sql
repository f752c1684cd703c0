SELECT * FROM user_locations
