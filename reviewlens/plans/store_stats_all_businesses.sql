-- Every business with listed figures beside observed ones (null when it has no review).
WITH r AS (SELECT DISTINCT * FROM reviews),
s AS (SELECT business_id, count(*) AS n, avg(stars) AS mean FROM r GROUP BY business_id)
SELECT b.business_id, b.name, b.city, b.state, b.categories, b.latitude, b.longitude, b.stars,
       b.review_count, s.n AS actual_review_count,
       round(s.mean::DECIMAL(38, 12), 2)::DOUBLE AS actual_avg_stars
FROM businesses b LEFT JOIN s USING (business_id)
ORDER BY b.business_id
