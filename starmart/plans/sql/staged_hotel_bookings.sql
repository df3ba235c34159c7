-- Typed staging of the landed hotel bookings file equals the hotel_bookings table.
SELECT * FROM hotel_bookings
