-- Most-reviewed businesses since 2024-10-02 (as_of 2024-12-31 minus 90 days).
WITH r AS (
  SELECT DISTINCT ON (review_id) review_id, business_id, stars, date FROM reviews
), recent AS (
  SELECT business_id, count(*) AS n, avg(stars) AS mean
  FROM r WHERE try_strptime(date, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-10-02 00:00:00'
  GROUP BY business_id
)
SELECT b.business_id, b.name, b.city, b.state, b.categories,
       s.n AS recent_review_count, round(s.mean::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating
FROM recent s JOIN businesses b USING (business_id)
ORDER BY s.n DESC, s.mean DESC NULLS LAST, b.business_id
LIMIT 10
