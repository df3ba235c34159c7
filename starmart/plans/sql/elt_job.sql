-- Rows of the seven staging tables and the nine mart tables.
WITH f AS (SELECT CASE WHEN departure_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' THEN departure_date END AS date_id, count(*) AS n, sum(price) AS s, count(price) AS k FROM flight_bookings GROUP BY 1),
     h AS (SELECT CASE WHEN check_in_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' THEN check_in_date END AS date_id, count(*) AS n, sum(price) AS s, count(price) AS k FROM hotel_bookings GROUP BY 1),
     daily AS (SELECT coalesce(f.date_id, h.date_id) AS fact_date, coalesce(f.n, 0) AS total_flight_bookings,
                      coalesce(h.n, 0) AS total_hotel_bookings FROM f FULL OUTER JOIN h ON f.date_id = h.date_id)
SELECT 'dim_aircrafts' AS table_name, count(*) AS row_count FROM aircrafts
UNION ALL SELECT 'dim_airlines', count(*) FROM airlines
UNION ALL SELECT 'dim_airports', count(*) FROM airports
UNION ALL SELECT 'dim_customers', count(*) FROM customers
UNION ALL SELECT 'dim_hotels', count(*) FROM hotel
UNION ALL SELECT 'dim_date', count(*) FROM range(DATE '2010-01-01', DATE '2025-01-12', INTERVAL 1 DAY)
UNION ALL SELECT 'fact_flight_bookings', count(*) FROM flight_bookings
UNION ALL SELECT 'fact_hotel_bookings', count(*) FROM hotel_bookings
UNION ALL SELECT 'fact_daily_bookings', count(*) FROM daily
UNION ALL SELECT 'aircrafts', count(*) FROM aircrafts
UNION ALL SELECT 'airlines', count(*) FROM airlines
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'hotel', count(*) FROM hotel
UNION ALL SELECT 'flight_bookings', count(*) FROM flight_bookings
UNION ALL SELECT 'hotel_bookings', count(*) FROM hotel_bookings
