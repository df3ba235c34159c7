-- Origin and destination airport keys of each flight booking.
SELECT f.trip_id, f.flight_number, f.seat_number, f.airport_src, f.airport_dst,
       md5(CAST(s.airport_id AS VARCHAR)) AS sk_airport_src, md5(CAST(d.airport_id AS VARCHAR)) AS sk_airport_dst
FROM flight_bookings f
LEFT JOIN airports s ON f.airport_src = s.airport_id
LEFT JOIN airports d ON f.airport_dst = d.airport_id
