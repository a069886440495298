-- Lower-cased word after each '#', in order of appearance, repeats kept; [] when none.
-- Word characters are spelled out as Unicode classes (letters, marks, digits, connector punctuation).
WITH r AS (SELECT DISTINCT review_id, text FROM reviews)
SELECT review_id,
       list_transform(regexp_extract_all(coalesce(text, ''), '#([\p{L}\p{Nl}\p{M}\p{Nd}\p{Pc}]+)', 1),
                      lambda t: lower(t)) AS hashtags
FROM r
