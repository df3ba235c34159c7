-- Non-NULL trip ids on more than one hotel booking row.
SELECT trip_id, count(*) AS n FROM hotel_bookings WHERE trip_id IS NOT NULL GROUP BY trip_id HAVING count(*) > 1
