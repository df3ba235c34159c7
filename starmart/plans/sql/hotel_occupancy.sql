WITH stays AS (SELECT DISTINCT trip_id, hotel_id, check_in_date, check_out_date FROM hotel_bookings),
     nights AS (SELECT h.hotel_id, CAST(unnest(generate_series(greatest(check_in_date, DATE '2010-01-01'),
                       least(check_out_date - 1, DATE '2025-01-11'), INTERVAL 1 DAY)) AS DATE) AS night
                FROM stays LEFT JOIN (SELECT DISTINCT hotel_id FROM hotel) h USING (hotel_id)
                WHERE check_out_date > check_in_date)
SELECT hotel_id, night, count(*) AS stays FROM nights GROUP BY ALL
