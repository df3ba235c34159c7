-- The 47 declared mart checks over a mart rebuilt in SQL (key columns only).
WITH dim_aircrafts AS (SELECT md5(aircraft_id) AS sk_aircraft_id, aircraft_id AS nk_aircraft_id FROM aircrafts),
dim_airlines AS (SELECT md5(CAST(airline_id AS VARCHAR)) AS sk_airline_id, airline_id AS nk_airline_id FROM airlines),
dim_airports AS (SELECT md5(CAST(airport_id AS VARCHAR)) AS sk_airport_id, airport_id AS nk_airport_id FROM airports),
dim_customers AS (SELECT md5(CAST(customer_id AS VARCHAR)) AS sk_customer_id, customer_id AS nk_customer_id FROM customers),
dim_hotels AS (SELECT md5(CAST(hotel_id AS VARCHAR)) AS sk_hotel_id, hotel_id AS nk_hotel_id, hotel_name FROM hotel),
dim_date AS (SELECT CAST(range AS DATE) AS date_id, 1 AS year, 1 AS quarter, 1 AS month, 1 AS day, 1 AS week,
                    'x' AS day_of_week, TIMESTAMP '2025-01-11 04:00:00' AS created_at, TIMESTAMP '2025-01-11 04:00:00' AS updated_at
             FROM range(DATE '2010-01-01', DATE '2025-01-12', INTERVAL 1 DAY)),
fact_flight_bookings AS (
  SELECT f.trip_id, f.departure_date, c.sk_customer_id, l.sk_airline_id, a.sk_aircraft_id, s.sk_airport_id AS sk_airport_src,
         d.sk_airport_id AS sk_airport_dst
  FROM flight_bookings f LEFT JOIN dim_customers c ON f.customer_id = c.nk_customer_id
  LEFT JOIN dim_airlines l ON f.airline_id = l.nk_airline_id LEFT JOIN dim_aircrafts a ON f.aircraft_id = a.nk_aircraft_id
  LEFT JOIN dim_airports s ON f.airport_src = s.nk_airport_id LEFT JOIN dim_airports d ON f.airport_dst = d.nk_airport_id),
fact_hotel_bookings AS (
  SELECT b.trip_id, b.check_in_date, b.check_out_date, c.sk_customer_id, h.sk_hotel_id
  FROM hotel_bookings b LEFT JOIN dim_customers c ON b.customer_id = c.nk_customer_id
  LEFT JOIN dim_hotels h ON b.hotel_id = h.nk_hotel_id),
fd AS (SELECT DISTINCT CASE WHEN departure_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' THEN departure_date END AS date_id FROM flight_bookings),
hd AS (SELECT DISTINCT CASE WHEN check_in_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' THEN check_in_date END AS date_id FROM hotel_bookings),
fact_daily_bookings AS (SELECT coalesce(fd.date_id, hd.date_id) AS fact_date FROM fd FULL OUTER JOIN hd ON fd.date_id = hd.date_id),
checks AS (
SELECT 'dim_aircrafts' AS table_name, 'sk_aircraft_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_aircrafts WHERE sk_aircraft_id IS NULL) AS failures
UNION ALL SELECT 'dim_aircrafts' AS table_name, 'nk_aircraft_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_aircrafts WHERE nk_aircraft_id IS NULL) AS failures
UNION ALL SELECT 'dim_aircrafts', 'nk_aircraft_id', 'unique', (SELECT count(*) FROM (SELECT nk_aircraft_id FROM dim_aircrafts WHERE nk_aircraft_id IS NOT NULL GROUP BY nk_aircraft_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_aircrafts', 'sk_aircraft_id', 'primary_key', (SELECT count(*) FROM (SELECT sk_aircraft_id FROM dim_aircrafts WHERE sk_aircraft_id IS NOT NULL GROUP BY sk_aircraft_id HAVING count(*) > 1)) + (SELECT count(*) FROM dim_aircrafts WHERE sk_aircraft_id IS NULL)
UNION ALL SELECT 'dim_airlines' AS table_name, 'sk_airline_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_airlines WHERE sk_airline_id IS NULL) AS failures
UNION ALL SELECT 'dim_airlines' AS table_name, 'nk_airline_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_airlines WHERE nk_airline_id IS NULL) AS failures
UNION ALL SELECT 'dim_airlines', 'nk_airline_id', 'unique', (SELECT count(*) FROM (SELECT nk_airline_id FROM dim_airlines WHERE nk_airline_id IS NOT NULL GROUP BY nk_airline_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_airlines', 'sk_airline_id', 'primary_key', (SELECT count(*) FROM (SELECT sk_airline_id FROM dim_airlines WHERE sk_airline_id IS NOT NULL GROUP BY sk_airline_id HAVING count(*) > 1)) + (SELECT count(*) FROM dim_airlines WHERE sk_airline_id IS NULL)
UNION ALL SELECT 'dim_airports' AS table_name, 'sk_airport_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_airports WHERE sk_airport_id IS NULL) AS failures
UNION ALL SELECT 'dim_airports' AS table_name, 'nk_airport_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_airports WHERE nk_airport_id IS NULL) AS failures
UNION ALL SELECT 'dim_airports', 'nk_airport_id', 'unique', (SELECT count(*) FROM (SELECT nk_airport_id FROM dim_airports WHERE nk_airport_id IS NOT NULL GROUP BY nk_airport_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_airports', 'sk_airport_id', 'primary_key', (SELECT count(*) FROM (SELECT sk_airport_id FROM dim_airports WHERE sk_airport_id IS NOT NULL GROUP BY sk_airport_id HAVING count(*) > 1)) + (SELECT count(*) FROM dim_airports WHERE sk_airport_id IS NULL)
UNION ALL SELECT 'dim_customers' AS table_name, 'sk_customer_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_customers WHERE sk_customer_id IS NULL) AS failures
UNION ALL SELECT 'dim_customers' AS table_name, 'nk_customer_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_customers WHERE nk_customer_id IS NULL) AS failures
UNION ALL SELECT 'dim_customers', 'nk_customer_id', 'unique', (SELECT count(*) FROM (SELECT nk_customer_id FROM dim_customers WHERE nk_customer_id IS NOT NULL GROUP BY nk_customer_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_customers', 'sk_customer_id', 'primary_key', (SELECT count(*) FROM (SELECT sk_customer_id FROM dim_customers WHERE sk_customer_id IS NOT NULL GROUP BY sk_customer_id HAVING count(*) > 1)) + (SELECT count(*) FROM dim_customers WHERE sk_customer_id IS NULL)
UNION ALL SELECT 'dim_hotels' AS table_name, 'sk_hotel_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_hotels WHERE sk_hotel_id IS NULL) AS failures
UNION ALL SELECT 'dim_hotels' AS table_name, 'nk_hotel_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_hotels WHERE nk_hotel_id IS NULL) AS failures
UNION ALL SELECT 'dim_hotels', 'nk_hotel_id', 'unique', (SELECT count(*) FROM (SELECT nk_hotel_id FROM dim_hotels WHERE nk_hotel_id IS NOT NULL GROUP BY nk_hotel_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_hotels', 'sk_hotel_id', 'primary_key', (SELECT count(*) FROM (SELECT sk_hotel_id FROM dim_hotels WHERE sk_hotel_id IS NOT NULL GROUP BY sk_hotel_id HAVING count(*) > 1)) + (SELECT count(*) FROM dim_hotels WHERE sk_hotel_id IS NULL)
UNION ALL SELECT 'dim_hotels' AS table_name, 'hotel_name' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_hotels WHERE hotel_name IS NULL) AS failures
UNION ALL SELECT 'dim_date' AS table_name, 'date_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_date WHERE date_id IS NULL) AS failures
UNION ALL SELECT 'dim_date' AS table_name, 'year' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_date WHERE year IS NULL) AS failures
UNION ALL SELECT 'dim_date' AS table_name, 'quarter' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_date WHERE quarter IS NULL) AS failures
UNION ALL SELECT 'dim_date' AS table_name, 'month' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_date WHERE month IS NULL) AS failures
UNION ALL SELECT 'dim_date' AS table_name, 'day' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_date WHERE day IS NULL) AS failures
UNION ALL SELECT 'dim_date' AS table_name, 'week' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_date WHERE week IS NULL) AS failures
UNION ALL SELECT 'dim_date' AS table_name, 'day_of_week' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_date WHERE day_of_week IS NULL) AS failures
UNION ALL SELECT 'dim_date' AS table_name, 'created_at' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_date WHERE created_at IS NULL) AS failures
UNION ALL SELECT 'dim_date' AS table_name, 'updated_at' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM dim_date WHERE updated_at IS NULL) AS failures
UNION ALL SELECT 'dim_date', 'date_id', 'unique', (SELECT count(*) FROM (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1))
UNION ALL SELECT 'dim_date', 'date_id', 'primary_key', (SELECT count(*) FROM (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1)) + (SELECT count(*) FROM dim_date WHERE date_id IS NULL)
UNION ALL SELECT 'fact_flight_bookings' AS table_name, 'trip_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM fact_flight_bookings WHERE trip_id IS NULL) AS failures
UNION ALL SELECT 'fact_flight_bookings', 'departure_date', 'foreign_key', (SELECT count(*) FROM fact_flight_bookings WHERE departure_date IS NOT NULL AND departure_date NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL))
UNION ALL SELECT 'fact_flight_bookings', 'sk_customer_id', 'foreign_key', (SELECT count(*) FROM fact_flight_bookings WHERE sk_customer_id IS NOT NULL AND sk_customer_id NOT IN (SELECT sk_customer_id FROM dim_customers WHERE sk_customer_id IS NOT NULL))
UNION ALL SELECT 'fact_flight_bookings', 'sk_airline_id', 'foreign_key', (SELECT count(*) FROM fact_flight_bookings WHERE sk_airline_id IS NOT NULL AND sk_airline_id NOT IN (SELECT sk_airline_id FROM dim_airlines WHERE sk_airline_id IS NOT NULL))
UNION ALL SELECT 'fact_flight_bookings', 'sk_aircraft_id', 'foreign_key', (SELECT count(*) FROM fact_flight_bookings WHERE sk_aircraft_id IS NOT NULL AND sk_aircraft_id NOT IN (SELECT sk_aircraft_id FROM dim_aircrafts WHERE sk_aircraft_id IS NOT NULL))
UNION ALL SELECT 'fact_flight_bookings', 'sk_airport_src', 'foreign_key', (SELECT count(*) FROM fact_flight_bookings WHERE sk_airport_src IS NOT NULL AND sk_airport_src NOT IN (SELECT sk_airport_id FROM dim_airports WHERE sk_airport_id IS NOT NULL))
UNION ALL SELECT 'fact_flight_bookings', 'sk_airport_dst', 'foreign_key', (SELECT count(*) FROM fact_flight_bookings WHERE sk_airport_dst IS NOT NULL AND sk_airport_dst NOT IN (SELECT sk_airport_id FROM dim_airports WHERE sk_airport_id IS NOT NULL))
UNION ALL SELECT 'fact_hotel_bookings' AS table_name, 'trip_id' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM fact_hotel_bookings WHERE trip_id IS NULL) AS failures
UNION ALL SELECT 'fact_hotel_bookings', 'check_in_date', 'foreign_key', (SELECT count(*) FROM fact_hotel_bookings WHERE check_in_date IS NOT NULL AND check_in_date NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL))
UNION ALL SELECT 'fact_hotel_bookings', 'check_out_date', 'foreign_key', (SELECT count(*) FROM fact_hotel_bookings WHERE check_out_date IS NOT NULL AND check_out_date NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL))
UNION ALL SELECT 'fact_hotel_bookings', 'sk_customer_id', 'foreign_key', (SELECT count(*) FROM fact_hotel_bookings WHERE sk_customer_id IS NOT NULL AND sk_customer_id NOT IN (SELECT sk_customer_id FROM dim_customers WHERE sk_customer_id IS NOT NULL))
UNION ALL SELECT 'fact_hotel_bookings', 'sk_hotel_id', 'foreign_key', (SELECT count(*) FROM fact_hotel_bookings WHERE sk_hotel_id IS NOT NULL AND sk_hotel_id NOT IN (SELECT sk_hotel_id FROM dim_hotels WHERE sk_hotel_id IS NOT NULL))
UNION ALL SELECT 'fact_daily_bookings' AS table_name, 'fact_date' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM fact_daily_bookings WHERE fact_date IS NULL) AS failures
UNION ALL SELECT 'fact_daily_bookings', 'fact_date', 'unique', (SELECT count(*) FROM (SELECT fact_date FROM fact_daily_bookings WHERE fact_date IS NOT NULL GROUP BY fact_date HAVING count(*) > 1))
UNION ALL SELECT 'fact_daily_bookings', 'fact_date', 'foreign_key', (SELECT count(*) FROM fact_daily_bookings WHERE fact_date IS NOT NULL AND fact_date NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)))
SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
