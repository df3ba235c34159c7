-- Distinct flight texts longer than 32 characters, per column.
SELECT 'flight_number' AS column_name, flight_number AS value, CAST(length(flight_number) AS INTEGER) AS length, count(*) AS n FROM flight_bookings WHERE length(flight_number) > 32 GROUP BY flight_number
UNION ALL
SELECT 'aircraft_id' AS column_name, aircraft_id AS value, CAST(length(aircraft_id) AS INTEGER) AS length, count(*) AS n FROM flight_bookings WHERE length(aircraft_id) > 32 GROUP BY aircraft_id
UNION ALL
SELECT 'flight_duration' AS column_name, flight_duration AS value, CAST(length(flight_duration) AS INTEGER) AS length, count(*) AS n FROM flight_bookings WHERE length(flight_duration) > 32 GROUP BY flight_duration
UNION ALL
SELECT 'travel_class' AS column_name, travel_class AS value, CAST(length(travel_class) AS INTEGER) AS length, count(*) AS n FROM flight_bookings WHERE length(travel_class) > 32 GROUP BY travel_class
UNION ALL
SELECT 'seat_number' AS column_name, seat_number AS value, CAST(length(seat_number) AS INTEGER) AS length, count(*) AS n FROM flight_bookings WHERE length(seat_number) > 32 GROUP BY seat_number
