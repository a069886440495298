-- Tokens per entity type in one-star reviews (dictionary look-up of the lower-cased token).
WITH r AS (SELECT DISTINCT review_id, text FROM reviews WHERE stars = 1 AND text IS NOT NULL),
t AS (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{Nd}_]+|[^\s\p{Z}]')) AS token FROM r)
SELECT d.ent_type, count(*) AS token_count
FROM t JOIN token_dictionary d ON lower(t.token) = d.token
WHERE d.ent_type IS NOT NULL AND d.ent_type <> ''
GROUP BY d.ent_type ORDER BY token_count DESC, d.ent_type
