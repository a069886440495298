-- Yearly review counts without the first and the last year.
WITH r AS (SELECT DISTINCT review_id, year(try_strptime(date, '%Y-%m-%d %H:%M:%S'))::INT AS year FROM reviews),
y AS (SELECT year, count(*) AS review_count FROM r WHERE year IS NOT NULL GROUP BY year)
SELECT year, review_count FROM y WHERE year > (SELECT min(year) FROM y) AND year < (SELECT max(year) FROM y) ORDER BY year
