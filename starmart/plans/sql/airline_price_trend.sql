-- Monthly mean price per airline, rounded half away from zero, and its change since the last month with prices.
WITH m AS (SELECT a.airline_id, a.airline_name, CAST(year(departure_date) AS INT) AS year,
                  CAST(month(departure_date) AS INT) AS month, count(*) AS seats, count(price) AS n,
                  CAST(sum(price) AS BIGINT) AS s
           FROM flight_bookings f LEFT JOIN airlines a ON f.airline_id = a.airline_id
           WHERE departure_date BETWEEN DATE '2010-01-01' AND DATE '2025-01-11' GROUP BY ALL),
p AS (SELECT *, CASE WHEN n > 0 THEN CAST(sign(s) * ((200 * abs(s) + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.01 END AS avg_price
      FROM m)
SELECT airline_id, airline_name, year, month, seats, avg_price,
       avg_price - last_value(avg_price IGNORE NULLS) OVER (
           PARTITION BY airline_id ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS price_change
FROM p
