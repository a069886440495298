-- Top ten states by review count, split by star value, with count and mean useful votes.
WITH r AS (SELECT DISTINCT * FROM reviews WHERE stars IS NOT NULL),
j AS (SELECT b.state, r.stars, r.useful FROM r JOIN businesses b USING (business_id) WHERE b.state IS NOT NULL),
t AS (SELECT state, count(*) AS bucket_count FROM j GROUP BY state ORDER BY bucket_count DESC, state LIMIT 10)
SELECT j.state, j.stars, t.bucket_count, count(*) AS review_count, avg(j.useful) AS avg_useful
FROM j JOIN t USING (state) GROUP BY j.state, j.stars, t.bucket_count
ORDER BY t.bucket_count DESC, j.state, j.stars
