-- Surrogate key of every distinct customer_id of the flight bookings, NULL included.
SELECT customer_id, md5(coalesce(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS sk
FROM (SELECT DISTINCT customer_id FROM flight_bookings)
