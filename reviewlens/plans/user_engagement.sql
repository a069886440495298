-- Per reviewer since 2024-07-04 (as_of 2024-12-31 minus 180 days): volume, rating, spacing,
-- peak frequency, gaps of at most a day and tier, from the user's reviews sorted by day.
WITH r AS (SELECT DISTINCT review_id, user_id, stars,
                  try_strptime(date, '%Y-%m-%d %H:%M:%S')::DATE AS d FROM reviews),
k AS (SELECT * FROM r WHERE d >= DATE '2024-07-04'),
o AS (SELECT *, d - lag(d) OVER (PARTITION BY user_id ORDER BY d, review_id) AS gap,
             count(*) OVER (PARTITION BY user_id ORDER BY d RANGE UNBOUNDED PRECEDING) AS upto,
             min(d) OVER (PARTITION BY user_id) AS first_d
      FROM k),
p AS (SELECT *, upto / ((d - first_d) / 7.0 + 1) AS freq FROM o)
SELECT user_id, count(*) AS total_reviews, avg(stars) AS avg_rating, avg(gap) AS avg_days_between_reviews,
       max(freq) AS peak_frequency, count(*) FILTER (WHERE gap <= 1) AS consecutive_review_days,
       CASE WHEN count(*) >= 20 THEN 'Power User' WHEN count(*) >= 10 THEN 'Active User'
            WHEN count(*) >= 5 THEN 'Regular User' ELSE 'Casual User' END AS engagement_level
FROM p GROUP BY user_id
