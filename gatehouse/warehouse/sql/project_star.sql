SELECT * FROM connect_attempts
