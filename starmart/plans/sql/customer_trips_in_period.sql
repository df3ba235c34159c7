-- Flight bookings of customer 1000001 departing in 2024.
SELECT trip_id, flight_number, departure_date, travel_class, seat_number, price FROM flight_bookings
WHERE customer_id = 1000001 AND departure_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
