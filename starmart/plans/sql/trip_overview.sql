WITH f AS (SELECT DISTINCT * FROM flight_bookings), h AS (SELECT DISTINCT * FROM hotel_bookings),
     both_sides AS (SELECT trip_id, 1 AS seat, departure_date, NULL AS hotel_id, NULL AS check_in_date, NULL AS check_out_date,
                           price, customer_id FROM f
                    UNION ALL SELECT trip_id, 0, NULL, hotel_id, check_in_date, check_out_date, price, customer_id FROM h)
SELECT trip_id, CAST(sum(seat) AS BIGINT) AS flight_seats, min(departure_date) AS first_departure,
       max(departure_date) AS last_departure, max(hotel_id) AS hotel_id, max(check_in_date) AS check_in_date,
       max(check_out_date) AS check_out_date, CAST(sum(price) AS BIGINT) AS total_price,
       count(DISTINCT customer_id) AS customers
FROM both_sides GROUP BY trip_id
