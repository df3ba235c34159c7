-- One row per source row and declared rule that it breaks.
WITH f AS (SELECT *, count(*) OVER k AS n, row_number() OVER k AS r, hash(b) AS h FROM flight_bookings b
           WINDOW k AS (PARTITION BY trip_id, flight_number, seat_number)),
fk AS (SELECT *, min(h) OVER k <> max(h) OVER k AS differ FROM f WINDOW k AS (PARTITION BY trip_id, flight_number, seat_number)),
s AS (SELECT *, row_number() OVER k AS r, hash(b) AS h FROM hotel_bookings b WINDOW k AS (PARTITION BY trip_id)),
sk AS (SELECT *, min(h) OVER k <> max(h) OVER k AS differ FROM s WINDOW k AS (PARTITION BY trip_id)),
flight AS (
    SELECT trip_id, flight_number, seat_number, unnest([
        {'rule': 'primary_key', 'c': NULL, 'broken': differ OR r > 1},
        {'rule': 'foreign_key', 'c': 'customer_id', 'broken': customer_id NOT IN (SELECT customer_id FROM customers)},
        {'rule': 'foreign_key', 'c': 'airline_id', 'broken': airline_id NOT IN (SELECT airline_id FROM airlines)},
        {'rule': 'foreign_key', 'c': 'aircraft_id', 'broken': aircraft_id NOT IN (SELECT aircraft_id FROM aircrafts)},
        {'rule': 'foreign_key', 'c': 'airport_src', 'broken': airport_src NOT IN (SELECT airport_id FROM airports)},
        {'rule': 'foreign_key', 'c': 'airport_dst', 'broken': airport_dst NOT IN (SELECT airport_id FROM airports)},
        {'rule': 'length', 'c': 'flight_number', 'broken': length(flight_number) > 32},
        {'rule': 'length', 'c': 'aircraft_id', 'broken': length(aircraft_id) > 32},
        {'rule': 'length', 'c': 'flight_duration', 'broken': length(flight_duration) > 32},
        {'rule': 'length', 'c': 'travel_class', 'broken': length(travel_class) > 32},
        {'rule': 'length', 'c': 'seat_number', 'broken': length(seat_number) > 32}]) AS x FROM fk),
hotel_side AS (
    SELECT trip_id, unnest([
        {'rule': 'primary_key', 'c': NULL, 'broken': differ OR r > 1},
        {'rule': 'foreign_key', 'c': 'customer_id', 'broken': customer_id NOT IN (SELECT customer_id FROM customers)},
        {'rule': 'foreign_key', 'c': 'hotel_id', 'broken': hotel_id NOT IN (SELECT hotel_id FROM hotel)}]) AS x FROM sk)
SELECT 'flight' AS side, trip_id, flight_number, seat_number, x.rule AS rule, x.c AS column_name FROM flight WHERE x.broken
UNION ALL
SELECT 'hotel', trip_id, NULL, NULL, x.rule, x.c FROM hotel_side WHERE x.broken
