-- Hotel bookings with the customer surrogate key, NULL for NULL or orphan ids.
SELECT b.*, CASE WHEN c.customer_id IS NOT NULL THEN md5(CAST(c.customer_id AS VARCHAR)) END AS sk_customer_id
FROM hotel_bookings b LEFT JOIN customers c ON b.customer_id = c.customer_id
