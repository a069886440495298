-- For each business the ten others with the largest share of common reviewers, through every reviewer's pairs.
WITH v AS (SELECT DISTINCT user_id, business_id FROM reviews WHERE business_id IN (SELECT business_id FROM businesses)),
n AS (SELECT business_id, count(*) AS n FROM v GROUP BY business_id),
p AS (
  SELECT x.business_id, y.business_id AS other_id, count(*) AS shared
  FROM v x JOIN v y ON x.user_id = y.user_id AND x.business_id <> y.business_id
  GROUP BY ALL HAVING count(*) >= 2
), s AS (
  SELECT p.business_id, other_id, shared, shared / (a.n + b.n - shared) AS similarity
  FROM p JOIN n a ON a.business_id = p.business_id JOIN n b ON b.business_id = other_id
)
SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, shared DESC, other_id) AS rank
FROM s QUALIFY rank <= 10
