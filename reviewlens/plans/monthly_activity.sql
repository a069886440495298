-- Reviews per calendar year and month of the parsed review time.
WITH r AS (SELECT DISTINCT review_id, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS ts FROM reviews)
SELECT year(ts)::INT AS year, month(ts)::INT AS month, count(*) AS review_count
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
