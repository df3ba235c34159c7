-- The source schema's declared rules as 28 checks.
WITH checks AS (
SELECT 'aircrafts' AS table_name, 'aircraft_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM aircrafts WHERE aircraft_id IS NULL) AS failures
UNION ALL SELECT 'airlines' AS table_name, 'airline_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM airlines WHERE airline_id IS NULL) AS failures
UNION ALL SELECT 'airports' AS table_name, 'airport_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM airports WHERE airport_id IS NULL) AS failures
UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM customers WHERE customer_id IS NULL) AS failures
UNION ALL SELECT 'hotel' AS table_name, 'hotel_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM hotel WHERE hotel_id IS NULL) AS failures
UNION ALL SELECT 'flight_bookings' AS table_name, 'trip_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM flight_bookings WHERE trip_id IS NULL) AS failures
UNION ALL SELECT 'flight_bookings' AS table_name, 'flight_number' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM flight_bookings WHERE flight_number IS NULL) AS failures
UNION ALL SELECT 'flight_bookings' AS table_name, 'seat_number' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM flight_bookings WHERE seat_number IS NULL) AS failures
UNION ALL SELECT 'hotel_bookings' AS table_name, 'trip_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM hotel_bookings WHERE trip_id IS NULL) AS failures
UNION ALL SELECT 'aircrafts', 'aircraft_id', 'primary_key', (SELECT count(*) FROM (SELECT aircraft_id FROM aircrafts GROUP BY aircraft_id HAVING count(*) > 1 OR aircraft_id IS NULL))
UNION ALL SELECT 'airlines', 'airline_id', 'primary_key', (SELECT count(*) FROM (SELECT airline_id FROM airlines GROUP BY airline_id HAVING count(*) > 1 OR airline_id IS NULL))
UNION ALL SELECT 'airports', 'airport_id', 'primary_key', (SELECT count(*) FROM (SELECT airport_id FROM airports GROUP BY airport_id HAVING count(*) > 1 OR airport_id IS NULL))
UNION ALL SELECT 'customers', 'customer_id', 'primary_key', (SELECT count(*) FROM (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL))
UNION ALL SELECT 'hotel', 'hotel_id', 'primary_key', (SELECT count(*) FROM (SELECT hotel_id FROM hotel GROUP BY hotel_id HAVING count(*) > 1 OR hotel_id IS NULL))
UNION ALL SELECT 'flight_bookings', 'trip_id,flight_number,seat_number', 'primary_key', (SELECT count(*) FROM (SELECT trip_id, flight_number, seat_number FROM flight_bookings GROUP BY trip_id, flight_number, seat_number HAVING count(*) > 1 OR trip_id IS NULL OR flight_number IS NULL OR seat_number IS NULL))
UNION ALL SELECT 'hotel_bookings', 'trip_id', 'primary_key', (SELECT count(*) FROM (SELECT trip_id FROM hotel_bookings GROUP BY trip_id HAVING count(*) > 1 OR trip_id IS NULL))
UNION ALL SELECT 'flight_bookings', 'aircraft_id', 'foreign_key', (SELECT count(*) FROM flight_bookings WHERE aircraft_id IS NOT NULL AND aircraft_id NOT IN (SELECT aircraft_id FROM aircrafts WHERE aircraft_id IS NOT NULL))
UNION ALL SELECT 'flight_bookings', 'airline_id', 'foreign_key', (SELECT count(*) FROM flight_bookings WHERE airline_id IS NOT NULL AND airline_id NOT IN (SELECT airline_id FROM airlines WHERE airline_id IS NOT NULL))
UNION ALL SELECT 'flight_bookings', 'airport_src', 'foreign_key', (SELECT count(*) FROM flight_bookings WHERE airport_src IS NOT NULL AND airport_src NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL))
UNION ALL SELECT 'flight_bookings', 'airport_dst', 'foreign_key', (SELECT count(*) FROM flight_bookings WHERE airport_dst IS NOT NULL AND airport_dst NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL))
UNION ALL SELECT 'flight_bookings', 'customer_id', 'foreign_key', (SELECT count(*) FROM flight_bookings WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'hotel_bookings', 'customer_id', 'foreign_key', (SELECT count(*) FROM hotel_bookings WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'hotel_bookings', 'hotel_id', 'foreign_key', (SELECT count(*) FROM hotel_bookings WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT hotel_id FROM hotel WHERE hotel_id IS NOT NULL))
UNION ALL SELECT 'flight_bookings', 'flight_number', 'max_length', (SELECT count(*) FROM flight_bookings WHERE length(flight_number) > 32)
UNION ALL SELECT 'flight_bookings', 'aircraft_id', 'max_length', (SELECT count(*) FROM flight_bookings WHERE length(aircraft_id) > 32)
UNION ALL SELECT 'flight_bookings', 'flight_duration', 'max_length', (SELECT count(*) FROM flight_bookings WHERE length(flight_duration) > 32)
UNION ALL SELECT 'flight_bookings', 'travel_class', 'max_length', (SELECT count(*) FROM flight_bookings WHERE length(travel_class) > 32)
UNION ALL SELECT 'flight_bookings', 'seat_number', 'max_length', (SELECT count(*) FROM flight_bookings WHERE length(seat_number) > 32))
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
