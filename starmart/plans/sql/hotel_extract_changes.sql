-- How each hotel changed between consecutive extract dates.
WITH x AS (SELECT DISTINCT run_date, hotel_id, hotel_name, hotel_address, city, country, hotel_score FROM hotel_extracts),
d AS (SELECT run_date AS d, lag(run_date) OVER (ORDER BY run_date) AS p FROM (SELECT DISTINCT run_date FROM x)),
c AS (SELECT d.d, x.* FROM x JOIN d ON x.run_date = d.d WHERE d.p IS NOT NULL),
pr AS (SELECT d.d, x.* FROM x JOIN d ON x.run_date = d.p),
j AS (SELECT coalesce(c.d, pr.d) AS run_date, coalesce(c.hotel_id, pr.hotel_id) AS hotel_id,
             CASE WHEN pr.hotel_id IS NULL THEN 'new' WHEN c.hotel_id IS NULL THEN 'deleted'
                  WHEN c.city IS DISTINCT FROM pr.city OR c.country IS DISTINCT FROM pr.country
                       OR c.hotel_score IS DISTINCT FROM pr.hotel_score THEN 'tracked'
                  WHEN c.hotel_name IS DISTINCT FROM pr.hotel_name OR c.hotel_address IS DISTINCT FROM pr.hotel_address
                       THEN 'untracked' END AS change_type
      FROM c FULL OUTER JOIN pr ON c.d = pr.d AND c.hotel_id = pr.hotel_id)
SELECT * FROM j WHERE change_type IS NOT NULL
