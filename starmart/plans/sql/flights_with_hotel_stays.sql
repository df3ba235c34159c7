-- Flights paired with hotel bookings of the same trip; NULL keys match each other.
SELECT f.trip_id, f.customer_id AS customer_id_x, f.flight_number, f.airline_id, f.aircraft_id, f.airport_src,
       f.airport_dst, f.departure_time, f.departure_date, f.flight_duration, f.travel_class, f.seat_number,
       f.price AS price_x, h.customer_id AS customer_id_y, h.hotel_id, h.check_in_date, h.check_out_date,
       h.price AS price_y, h.breakfast_included
FROM flight_bookings f JOIN hotel_bookings h ON f.trip_id IS NOT DISTINCT FROM h.trip_id
