-- Bookings and price sums per side and day, the calendar aside.
SELECT 'flight' AS side, departure_date AS day, count(*) AS total_bookings, count(price) AS priced_bookings,
       CAST(sum(price) AS BIGINT) AS price_sum FROM flight_bookings GROUP BY 2
UNION ALL
SELECT 'hotel', check_in_date, count(*), count(price), CAST(sum(price) AS BIGINT) FROM hotel_bookings GROUP BY 2
