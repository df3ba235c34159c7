-- The ten latest departures, NULL dates first, ties on the other columns in byte order.
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, flight_number, departure_date, travel_class, seat_number, price
FROM flight_bookings
WINDOW w AS (ORDER BY departure_date DESC NULLS FIRST, flight_number NULLS LAST,
             travel_class NULLS LAST, seat_number NULLS LAST, price NULLS LAST)
QUALIFY rank <= 10
