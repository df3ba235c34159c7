-- Hotels whose name is NULL.
SELECT * FROM hotel WHERE hotel_name IS NULL
