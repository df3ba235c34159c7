-- Bookings per customer; those of unknown customers in one row without an id.
WITH f AS (SELECT c.customer_id, trip_id, price, departure_date AS day
           FROM flight_bookings b LEFT JOIN customers c ON b.customer_id = c.customer_id),
h AS (SELECT c.customer_id, price, check_in_date AS day
      FROM hotel_bookings b LEFT JOIN customers c ON b.customer_id = c.customer_id),
who AS (SELECT customer_id FROM customers UNION SELECT customer_id FROM f UNION SELECT customer_id FROM h),
fa AS (SELECT customer_id, count(DISTINCT trip_id) AS trips, count(*) AS seats, sum(price) AS spend, min(day) AS lo,
              max(day) AS hi FROM f GROUP BY 1),
ha AS (SELECT customer_id, count(*) AS stays, sum(price) AS spend, min(day) AS lo, max(day) AS hi FROM h GROUP BY 1)
SELECT who.customer_id, coalesce(trips, 0) AS flight_trips, coalesce(seats, 0) AS flight_seats,
       coalesce(stays, 0) AS hotel_stays, CAST(coalesce(fa.spend, 0) AS BIGINT) AS flight_spend,
       CAST(coalesce(ha.spend, 0) AS BIGINT) AS hotel_spend, least(fa.lo, ha.lo) AS first_day, greatest(fa.hi, ha.hi) AS last_day
FROM who LEFT JOIN fa ON who.customer_id IS NOT DISTINCT FROM fa.customer_id
         LEFT JOIN ha ON who.customer_id IS NOT DISTINCT FROM ha.customer_id
