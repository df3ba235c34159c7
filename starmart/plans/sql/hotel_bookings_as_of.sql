-- Hotel bookings with the hotel's version of the day of check-in, or else its first version.
WITH history AS (
WITH hx AS (SELECT DISTINCT * FROM hotel_extracts),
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
SELECT * FROM hh
), numbered AS (SELECT row_number() OVER () AS n, * FROM hotel_bookings),
ranked AS (
    SELECT b.n, b.trip_id, b.hotel_id, b.check_in_date, b.price, h.city, h.country, h.hotel_score, h.valid_from,
           row_number() OVER (PARTITION BY b.n ORDER BY CAST(h.valid_from AS DATE) <= b.check_in_date DESC,
               CASE WHEN CAST(h.valid_from AS DATE) <= b.check_in_date THEN -epoch(h.valid_from) ELSE epoch(h.valid_from) END) AS r
    FROM numbered b LEFT JOIN history h ON b.hotel_id = h.nk_hotel_id AND b.check_in_date IS NOT NULL)
SELECT trip_id, hotel_id, check_in_date, price, city, country, hotel_score, valid_from FROM ranked WHERE r = 1
