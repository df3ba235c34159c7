-- Soundness checks of both histories (pairs of overlapping versions counted directly).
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
       FROM hv),
checks AS (
SELECT 'customer' AS history, 'one_open_version' AS check_name,
       (SELECT count(*) FROM (SELECT sk_customer_id FROM ch GROUP BY sk_customer_id HAVING count(*) FILTER (WHERE valid_to IS NULL) <> 1)) AS failures
UNION ALL SELECT 'customer', 'overlap', (SELECT count(*) FROM ch a JOIN ch b ON a.sk_customer_id = b.sk_customer_id AND a.scd_id < b.scd_id
       WHERE a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31') AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31'))
UNION ALL SELECT 'customer', 'order', (SELECT count(*) FROM ch WHERE valid_to IS NOT NULL AND valid_to <= valid_from)
UNION ALL SELECT 'customer', 'unique_scd_id', (SELECT count(*) FROM (SELECT scd_id FROM ch GROUP BY scd_id HAVING count(*) > 1))
UNION ALL
SELECT 'hotel' AS history, 'one_open_version' AS check_name,
       (SELECT count(*) FROM (SELECT sk_hotel_id FROM hh GROUP BY sk_hotel_id HAVING count(*) FILTER (WHERE valid_to IS NULL) <> 1)) AS failures
UNION ALL SELECT 'hotel', 'overlap', (SELECT count(*) FROM hh a JOIN hh b ON a.sk_hotel_id = b.sk_hotel_id AND a.scd_id < b.scd_id
       WHERE a.valid_from < coalesce(b.valid_to, TIMESTAMP '9999-12-31') AND b.valid_from < coalesce(a.valid_to, TIMESTAMP '9999-12-31'))
UNION ALL SELECT 'hotel', 'order', (SELECT count(*) FROM hh WHERE valid_to IS NOT NULL AND valid_to <= valid_from)
UNION ALL SELECT 'hotel', 'unique_scd_id', (SELECT count(*) FROM (SELECT scd_id FROM hh GROUP BY scd_id HAVING count(*) > 1))
)
SELECT history, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
