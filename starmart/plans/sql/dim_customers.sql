-- Customer dimension, attributes copied unchanged.
SELECT md5(coalesce(CAST(customer_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS sk_customer_id, customer_id AS nk_customer_id,
       customer_first_name, customer_family_name, customer_gender, customer_birth_date,
       customer_country, customer_phone_number, TIMESTAMP '2025-01-11 04:00:00' AS created_at, TIMESTAMP '2025-01-11 04:00:00' AS updated_at
FROM customers
