-- Airport dimension, source defects kept.
SELECT md5(coalesce(CAST(airport_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS sk_airport_id, airport_id AS nk_airport_id,
       airport_name, city, latitude, longitude, TIMESTAMP '2025-01-11 04:00:00' AS created_at, TIMESTAMP '2025-01-11 04:00:00' AS updated_at
FROM airports
