-- Listed figures of each reviewed business beside the observed review count and mean.
WITH r AS (SELECT DISTINCT * FROM reviews),
s AS (SELECT business_id, count(*) AS n, avg(stars) AS mean FROM r GROUP BY business_id)
SELECT b.business_id, b.name, b.city, b.state, b.categories, b.stars, b.review_count,
       s.n AS actual_review_count, round(s.mean::DECIMAL(38, 12), 2)::DOUBLE AS actual_avg_stars
FROM s JOIN businesses b USING (business_id)
ORDER BY s.n DESC, b.business_id
