-- Flight key combinations that repeat or have a NULL part.
SELECT trip_id, flight_number, seat_number, count(*) AS n
FROM flight_bookings GROUP BY trip_id, flight_number, seat_number
HAVING count(*) > 1 OR trip_id IS NULL OR flight_number IS NULL OR seat_number IS NULL
