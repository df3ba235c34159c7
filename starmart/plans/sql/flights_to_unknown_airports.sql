-- Flight bookings whose destination airport does not exist.
SELECT f.* FROM flight_bookings f
WHERE f.airport_dst IS NOT NULL AND NOT EXISTS (SELECT 1 FROM airports a WHERE a.airport_id = f.airport_dst)
