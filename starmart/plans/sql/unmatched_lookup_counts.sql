-- NULL and orphan references per fact and dimension role.
SELECT 'fact_flight_bookings' AS fact_name, 'customer_id' AS role, count(*) FILTER (WHERE customer_id IS NULL) AS null_reference,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_reference,
       count(*) AS rows FROM flight_bookings
UNION ALL
SELECT 'fact_flight_bookings' AS fact_name, 'airline_id' AS role, count(*) FILTER (WHERE airline_id IS NULL) AS null_reference,
       count(*) FILTER (WHERE airline_id IS NOT NULL AND airline_id NOT IN (SELECT airline_id FROM airlines WHERE airline_id IS NOT NULL)) AS orphan_reference,
       count(*) AS rows FROM flight_bookings
UNION ALL
SELECT 'fact_flight_bookings' AS fact_name, 'aircraft_id' AS role, count(*) FILTER (WHERE aircraft_id IS NULL) AS null_reference,
       count(*) FILTER (WHERE aircraft_id IS NOT NULL AND aircraft_id NOT IN (SELECT aircraft_id FROM aircrafts WHERE aircraft_id IS NOT NULL)) AS orphan_reference,
       count(*) AS rows FROM flight_bookings
UNION ALL
SELECT 'fact_flight_bookings' AS fact_name, 'airport_src' AS role, count(*) FILTER (WHERE airport_src IS NULL) AS null_reference,
       count(*) FILTER (WHERE airport_src IS NOT NULL AND airport_src NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)) AS orphan_reference,
       count(*) AS rows FROM flight_bookings
UNION ALL
SELECT 'fact_flight_bookings' AS fact_name, 'airport_dst' AS role, count(*) FILTER (WHERE airport_dst IS NULL) AS null_reference,
       count(*) FILTER (WHERE airport_dst IS NOT NULL AND airport_dst NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL)) AS orphan_reference,
       count(*) AS rows FROM flight_bookings
UNION ALL
SELECT 'fact_hotel_bookings' AS fact_name, 'customer_id' AS role, count(*) FILTER (WHERE customer_id IS NULL) AS null_reference,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) AS orphan_reference,
       count(*) AS rows FROM hotel_bookings
UNION ALL
SELECT 'fact_hotel_bookings' AS fact_name, 'hotel_id' AS role, count(*) FILTER (WHERE hotel_id IS NULL) AS null_reference,
       count(*) FILTER (WHERE hotel_id IS NOT NULL AND hotel_id NOT IN (SELECT hotel_id FROM hotel WHERE hotel_id IS NOT NULL)) AS orphan_reference,
       count(*) AS rows FROM hotel_bookings
