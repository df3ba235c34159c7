-- Airline dimension.
SELECT md5(coalesce(CAST(airline_id AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS sk_airline_id, airline_id AS nk_airline_id,
       airline_name, country, airline_iata, airline_icao, alias, TIMESTAMP '2025-01-11 04:00:00' AS created_at, TIMESTAMP '2025-01-11 04:00:00' AS updated_at
FROM airlines
