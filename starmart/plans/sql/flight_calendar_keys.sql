-- Departure day mapped to the calendar 2010-01-01 .. 2025-01-11.
SELECT trip_id, flight_number, seat_number, departure_date,
       CASE WHEN departure_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' THEN departure_date END AS date_id
FROM flight_bookings
