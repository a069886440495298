-- The ten most active reviewers with at least ten reviews.
WITH r AS (SELECT DISTINCT review_id, user_id, stars, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS ts FROM reviews),
u AS (SELECT user_id, count(*) AS total_reviews, avg(stars) AS mean, min(ts) AS first_review, max(ts) AS last_review
      FROM r WHERE ts IS NOT NULL GROUP BY user_id HAVING count(*) >= 10)
SELECT user_id, total_reviews, round(mean::DECIMAL(38, 12), 2)::DOUBLE AS avg_stars, first_review, last_review,
       (last_review::DATE - first_review::DATE)::INT AS days_active,
       CASE WHEN total_reviews >= 100 THEN 'High' WHEN total_reviews >= 20 THEN 'Medium' ELSE 'Low' END AS review_frequency
FROM u ORDER BY total_reviews DESC, user_id LIMIT 10
