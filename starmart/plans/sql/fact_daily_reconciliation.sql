-- Booking fact rows per side against the daily fact's summed totals.
WITH f AS (SELECT CASE WHEN departure_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' THEN departure_date END AS date_id, count(*) AS n, sum(price) AS s, count(price) AS k FROM flight_bookings GROUP BY 1),
     h AS (SELECT CASE WHEN check_in_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' THEN check_in_date END AS date_id, count(*) AS n, sum(price) AS s, count(price) AS k FROM hotel_bookings GROUP BY 1),
     daily AS (SELECT coalesce(f.date_id, h.date_id) AS fact_date, coalesce(f.n, 0) AS total_flight_bookings,
                      coalesce(h.n, 0) AS total_hotel_bookings FROM f FULL OUTER JOIN h ON f.date_id = h.date_id)
SELECT 'flight' AS side, (SELECT count(*) FROM flight_bookings) AS fact_rows,
       CAST((SELECT sum(total_flight_bookings) FROM daily) AS BIGINT) AS daily_total,
       (SELECT count(*) FROM flight_bookings) = (SELECT sum(total_flight_bookings) FROM daily) AS matches
UNION ALL
SELECT 'hotel', (SELECT count(*) FROM hotel_bookings),
       CAST((SELECT sum(total_hotel_bookings) FROM daily) AS BIGINT),
       (SELECT count(*) FROM hotel_bookings) = (SELECT sum(total_hotel_bookings) FROM daily)
