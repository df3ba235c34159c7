-- Versions opened and closed by the 2025-01-11 05:00 snapshot, and the histories' sizes after it.
WITH x AS (SELECT DISTINCT * FROM customer_extracts),
y AS (SELECT *, lag(run_date) OVER w AS prev_date, lag(customer_country) OVER w AS prev_tracked
      FROM x WINDOW w AS (PARTITION BY customer_id ORDER BY run_date)),
v AS (SELECT *, CAST(run_date AS TIMESTAMP) + INTERVAL 5 HOUR AS ts FROM y
      WHERE prev_date IS NULL OR prev_tracked IS DISTINCT FROM customer_country),
ch AS (SELECT md5(CAST(customer_id AS VARCHAR)) AS sk_customer_id, customer_id AS nk_customer_id, customer_first_name,
              customer_family_name, customer_gender, customer_birth_date, customer_country, customer_phone_number,
              md5(md5(CAST(customer_id AS VARCHAR)) || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S')) AS scd_id,
              ts AS scd_updated_at, ts AS valid_from,
              lead(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS valid_to
       FROM v),
hx AS (SELECT DISTINCT * FROM hotel_extracts),
hy AS (SELECT *, lag(run_date) OVER w AS prev_date, lag(city) OVER w AS p_city, lag(country) OVER w AS p_country,
              lag(hotel_score) OVER w AS p_score
       FROM hx WINDOW w AS (PARTITION BY hotel_id ORDER BY run_date)),
hv AS (SELECT *, CAST(run_date AS TIMESTAMP) + INTERVAL 5 HOUR AS ts FROM hy
       WHERE prev_date IS NULL OR p_city IS DISTINCT FROM city OR p_country IS DISTINCT FROM country
             OR p_score IS DISTINCT FROM hotel_score),
hh AS (SELECT md5(CAST(hotel_id AS VARCHAR)) AS sk_hotel_id, hotel_id AS nk_hotel_id, hotel_name, hotel_address, city,
              country, hotel_score,
              md5(md5(CAST(hotel_id AS VARCHAR)) || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S')) AS scd_id,
              ts AS scd_updated_at, ts AS valid_from,
              lead(ts) OVER (PARTITION BY hotel_id ORDER BY ts) AS valid_to
       FROM hv)
SELECT 'customer' AS history,
       count(*) FILTER (WHERE valid_from = TIMESTAMP '2025-01-11 05:00:00') AS opened,
       count(*) FILTER (WHERE valid_to = TIMESTAMP '2025-01-11 05:00:00') AS closed,
       count(*) FILTER (WHERE valid_to IS NULL) AS open_rows, count(*) AS total_rows FROM ch
UNION ALL
SELECT 'hotel', count(*) FILTER (WHERE valid_from = TIMESTAMP '2025-01-11 05:00:00'),
       count(*) FILTER (WHERE valid_to = TIMESTAMP '2025-01-11 05:00:00'),
       count(*) FILTER (WHERE valid_to IS NULL), count(*) FROM hh
