-- Reviewers with at least 50 reviews, with vote totals, profile fields and votes per review.
WITH r AS (SELECT DISTINCT * FROM reviews),
u AS (SELECT user_id, count(*) AS review_count, sum(coalesce(useful, 0))::BIGINT AS useful_votes,
             sum(coalesce(funny, 0))::BIGINT AS funny_votes, sum(coalesce(cool, 0))::BIGINT AS cool_votes
      FROM r GROUP BY user_id HAVING count(*) >= 50)
SELECT u.user_id, p.name, u.review_count, p.average_stars, u.useful_votes, u.funny_votes, u.cool_votes,
       p.yelping_since, p.fans, (u.useful_votes + u.funny_votes + u.cool_votes)::DOUBLE / u.review_count AS engagement_score
FROM u JOIN reviewers p USING (user_id)
ORDER BY u.review_count DESC, u.useful_votes DESC, u.user_id LIMIT 10
