-- Customers as read back from CSV: empty text comes back as NULL.
SELECT customer_id, nullif(customer_first_name, '') AS customer_first_name,
       nullif(customer_family_name, '') AS customer_family_name, nullif(customer_gender, '') AS customer_gender,
       customer_birth_date, nullif(customer_country, '') AS customer_country, customer_phone_number
FROM customers
