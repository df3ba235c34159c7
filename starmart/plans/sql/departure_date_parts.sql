-- Calendar parts of each distinct departure date.
SELECT departure_date, CAST(year(departure_date) AS INTEGER) AS year, CAST(quarter(departure_date) AS INTEGER) AS quarter,
       CAST(month(departure_date) AS INTEGER) AS month, CAST(day(departure_date) AS INTEGER) AS day
FROM (SELECT DISTINCT departure_date FROM flight_bookings WHERE departure_date IS NOT NULL)
