-- The ten latest check-ins, NULL dates first, ties on the other columns.
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, hotel_id, check_in_date, check_out_date, price, breakfast_included
FROM hotel_bookings
WINDOW w AS (ORDER BY check_in_date DESC NULLS FIRST, hotel_id NULLS LAST, check_out_date NULLS LAST,
             price NULLS LAST, breakfast_included NULLS LAST)
QUALIFY rank <= 10
