-- Aircraft dimension: the text key hashed exactly as written.
SELECT md5(coalesce(aircraft_id, '_dbt_utils_surrogate_key_null_')) AS sk_aircraft_id, aircraft_id AS nk_aircraft_id,
       aircraft_name, aircraft_iata, aircraft_icao, TIMESTAMP '2025-01-11 04:00:00' AS created_at, TIMESTAMP '2025-01-11 04:00:00' AS updated_at
FROM aircrafts
