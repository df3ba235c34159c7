-- Rows and exact rounded mean price per departure day; out-of-calendar days in one NULL group.
SELECT date_id, CAST(n AS BIGINT) AS total_flight_bookings, CAST(CASE WHEN k > 0 THEN CAST(sign(s) * ((200 * abs(s) + k) // (2 * k)) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2)) AS avg_flight_price
FROM (SELECT CASE WHEN departure_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' THEN departure_date END AS date_id, count(*) AS n, sum(price) AS s, count(price) AS k
      FROM flight_bookings GROUP BY 1)
