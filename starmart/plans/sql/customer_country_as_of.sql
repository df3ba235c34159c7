-- Customer country valid at 2025-01-09 12:00.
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
       FROM v)
SELECT nk_customer_id, customer_country, valid_from FROM ch
WHERE valid_from <= TIMESTAMP '2025-01-09 12:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2025-01-09 12:00:00' < valid_to)
