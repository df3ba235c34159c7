-- English weekday name of each distinct departure date, padded to nine characters.
SELECT departure_date, rpad(dayname(departure_date), 9, ' ') AS day_of_week
FROM (SELECT DISTINCT departure_date FROM flight_bookings WHERE departure_date IS NOT NULL)
