-- Generic type-2 history of hotels from the extracts of 2025-01-10 and 2025-01-11, keyed by hotel_id.
WITH hx AS (SELECT DISTINCT * FROM hotel_extracts WHERE run_date IN (DATE '2025-01-10', DATE '2025-01-11')),
hy AS (SELECT *, lag(run_date) OVER w AS prev_date, lag(city) OVER w AS p_city, lag(country) OVER w AS p_country,
              lag(hotel_score) OVER w AS p_score
       FROM hx WINDOW w AS (PARTITION BY hotel_id ORDER BY run_date)),
hv AS (SELECT *, CAST(run_date AS TIMESTAMP) + INTERVAL 5 HOUR AS ts FROM hy
       WHERE prev_date IS NULL OR p_city IS DISTINCT FROM city OR p_country IS DISTINCT FROM country
             OR p_score IS DISTINCT FROM hotel_score)
SELECT hotel_id, hotel_name, hotel_address, city, country, hotel_score,
       md5(CAST(hotel_id AS VARCHAR) || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       ts AS scd_updated_at, ts AS valid_from, lead(ts) OVER (PARTITION BY hotel_id ORDER BY ts) AS valid_to
FROM hv
