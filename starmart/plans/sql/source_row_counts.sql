-- Rows of each source table and data lines of each landed file.
SELECT 'aircrafts' AS name, count(*) AS rows FROM aircrafts
UNION ALL
SELECT 'airlines' AS name, count(*) AS rows FROM airlines
UNION ALL
SELECT 'airports' AS name, count(*) AS rows FROM airports
UNION ALL
SELECT 'customers' AS name, count(*) AS rows FROM customers
UNION ALL
SELECT 'hotel' AS name, count(*) AS rows FROM hotel
UNION ALL
SELECT 'flight_bookings' AS name, count(*) AS rows FROM flight_bookings
UNION ALL
SELECT 'hotel_bookings' AS name, count(*) AS rows FROM hotel_bookings
UNION ALL SELECT file_name, count(*) FROM extract_lines WHERE line_no > 0 GROUP BY file_name
