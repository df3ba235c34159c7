-- Exact mean price per airline, rounded half away from zero to two places.
SELECT airline_id, CAST(CASE WHEN k > 0 THEN CAST(sign(s) * ((200 * abs(s) + k) // (2 * k)) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2)) AS avg_price
FROM (SELECT airline_id, sum(price) AS s, count(price) AS k FROM flight_bookings GROUP BY 1)
