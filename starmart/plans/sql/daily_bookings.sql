-- Daily fact: counts and exact averages per side, zeros for a missing side.
WITH f AS (SELECT CASE WHEN departure_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' THEN departure_date END AS date_id, count(*) AS n, sum(price) AS s, count(price) AS k FROM flight_bookings GROUP BY 1),
     h AS (SELECT CASE WHEN check_in_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' THEN check_in_date END AS date_id, count(*) AS n, sum(price) AS s, count(price) AS k FROM hotel_bookings GROUP BY 1)
SELECT coalesce(f.date_id, h.date_id) AS fact_date,
       CAST(coalesce(f.n, 0) AS BIGINT) AS total_flight_bookings,
       CAST(coalesce(h.n, 0) AS BIGINT) AS total_hotel_bookings,
       coalesce(CAST(CASE WHEN f.k > 0 THEN CAST(sign(f.s) * ((200 * abs(f.s) + f.k) // (2 * f.k)) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS avg_flight_price,
       coalesce(CAST(CASE WHEN h.k > 0 THEN CAST(sign(h.s) * ((200 * abs(h.s) + h.k) // (2 * h.k)) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS avg_hotel_price
FROM f FULL OUTER JOIN h ON f.date_id = h.date_id
