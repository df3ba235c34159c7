-- Every calendar day with its hotel check-ins, zeros where there are none.
WITH cal AS (SELECT CAST(range AS DATE) AS date_id FROM range(DATE '2010-01-01', DATE '2025-01-12', INTERVAL 1 DAY)),
     h AS (SELECT check_in_date AS date_id, count(*) AS n, sum(price) AS s, count(price) AS k FROM hotel_bookings GROUP BY 1)
SELECT cal.date_id, CAST(coalesce(h.n, 0) AS BIGINT) AS total_hotel_bookings,
       coalesce(CAST(CASE WHEN h.k > 0 THEN CAST(sign(h.s) * ((200 * abs(h.s) + h.k) // (2 * h.k)) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS avg_hotel_price
FROM cal LEFT JOIN h ON cal.date_id = h.date_id
