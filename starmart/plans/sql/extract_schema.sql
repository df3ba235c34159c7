-- Data lines landed per source table.
SELECT 'aircrafts' AS table_name, count(*) AS rows FROM aircrafts
UNION ALL
SELECT 'airlines' AS table_name, count(*) AS rows FROM airlines
UNION ALL
SELECT 'airports' AS table_name, count(*) AS rows FROM airports
UNION ALL
SELECT 'customers' AS table_name, count(*) AS rows FROM customers
UNION ALL
SELECT 'flight_bookings' AS table_name, count(*) AS rows FROM flight_bookings
UNION ALL
SELECT 'hotel' AS table_name, count(*) AS rows FROM hotel
UNION ALL
SELECT 'hotel_bookings' AS table_name, count(*) AS rows FROM hotel_bookings
