-- ISO week and calendar year of each distinct check-in date.
SELECT check_in_date, CAST(weekofyear(check_in_date) AS INTEGER) AS week, CAST(year(check_in_date) AS INTEGER) AS year
FROM (SELECT DISTINCT check_in_date FROM hotel_bookings WHERE check_in_date IS NOT NULL)
