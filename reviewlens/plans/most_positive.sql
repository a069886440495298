-- Businesses with the most reviews of four stars or more.
WITH r AS (SELECT DISTINCT * FROM reviews),
s AS (SELECT business_id, count(*) AS total, count(*) FILTER (WHERE stars >= 4) AS pos,
             avg(stars) FILTER (WHERE stars >= 4) AS pmean,
             sum(coalesce(useful, 0)) FILTER (WHERE stars >= 4)::BIGINT AS useful
      FROM r GROUP BY business_id HAVING count(*) FILTER (WHERE stars >= 4) > 0)
SELECT b.business_id, b.name, b.city, b.state, b.categories, s.pos AS positive_review_count,
       s.total AS total_review_count,
       round((s.pos::DOUBLE / s.total)::DECIMAL(38, 12), 3)::DOUBLE AS positive_ratio,
       round(s.pmean::DECIMAL(38, 12), 2)::DOUBLE AS avg_positive_rating, s.useful AS total_useful_votes
FROM s JOIN businesses b USING (business_id)
ORDER BY s.pos DESC, s.pos::DOUBLE / s.total DESC, b.business_id LIMIT 10
