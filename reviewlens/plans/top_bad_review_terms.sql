-- The fifteen most frequent lemmas of one-star reviews without stop words, punctuation or
-- tokens lacking a letter or digit.
WITH r AS (SELECT DISTINCT review_id, text FROM reviews WHERE stars = 1 AND text IS NOT NULL),
t AS (SELECT unnest(regexp_extract_all(text, '[\p{L}\p{Nd}_]+|[^\s\p{Z}]')) AS token FROM r),
l AS (SELECT t.token, coalesce(d.lemma, lower(t.token)) AS lemma, coalesce(d.is_stop, false) AS is_stop,
             regexp_full_match(t.token, '\p{P}+') AS is_punct
      FROM t LEFT JOIN token_dictionary d ON lower(t.token) = d.token)
SELECT lemma, count(*) AS count FROM l
WHERE NOT is_stop AND NOT is_punct AND regexp_matches(token, '[\p{L}\p{Nd}]')
GROUP BY lemma ORDER BY count DESC, lemma LIMIT 15
