-- Highest mean review rating among businesses with at least 50 rated reviews.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE stars IS NOT NULL),
s AS (SELECT business_id, count(*) AS n, avg(stars) AS mean, sum(coalesce(useful, 0))::BIGINT AS useful
      FROM r GROUP BY business_id HAVING count(*) >= 50)
SELECT b.business_id, b.name, b.city, b.state, b.categories, s.n AS total_reviews,
       round(s.mean::DECIMAL(38, 12), 2)::DOUBLE AS avg_review_stars, s.useful AS total_useful,
       b.stars AS business_avg_stars
FROM s JOIN businesses b USING (business_id)
ORDER BY s.mean DESC, s.n DESC, b.business_id LIMIT 10
