-- Type-1 dimension over hotel with name and city, stamped at 04:00 Jakarta time.
SELECT md5(coalesce(CAST(hotel_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS sk_hotel_id, hotel_id AS nk_hotel_id,
       hotel_name, city, TIMESTAMP '2025-01-11 04:00:00' AS created_at, TIMESTAMP '2025-01-11 04:00:00' AS updated_at
FROM hotel
