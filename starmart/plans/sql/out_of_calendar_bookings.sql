-- Bookings outside the calendar 2010-01-01 .. 2025-01-11 by side and reason.
WITH x AS (
  SELECT 'flight' AS side, departure_date AS day, price FROM flight_bookings
  UNION ALL SELECT 'hotel', check_in_date, price FROM hotel_bookings),
r AS (SELECT side, day, price, CASE WHEN day IS NULL THEN 'null_date' WHEN day < DATE '2010-01-01' THEN 'before_calendar'
                                    WHEN day > DATE '2025-01-11' THEN 'after_run_date' END AS reason FROM x)
SELECT side, reason, count(*) AS rows, CAST(sum(price) AS BIGINT) AS price_sum, min(day) AS first_day, max(day) AS last_day
FROM r WHERE reason IS NOT NULL GROUP BY side, reason
