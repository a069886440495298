-- The all-text export cast to declared types: plain decimals and integers after trimming, dates by
-- the first matching of four formats; anything else null.
WITH t AS (
  SELECT *,
         CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(review_date, '%Y-%m-%d %H:%M:%S') END AS a,
         CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(review_date, '%Y-%m-%d') END AS b,
         CASE WHEN regexp_full_match(review_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(review_date, '%m/%d/%Y') END AS c,
         CASE WHEN regexp_full_match(review_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(review_date, '%d/%m/%Y') END AS d
  FROM review_export)
SELECT row_index, review_id, business_id, reviewer_id,
       CASE WHEN regexp_full_match(trim(review_stars), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(review_stars) AS DOUBLE) END AS review_stars,
       CASE WHEN regexp_full_match(trim(business_stars), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(trim(business_stars) AS DOUBLE) END AS business_stars,
       CASE WHEN regexp_full_match(trim(review_useful), '[+-]?[0-9]+') THEN TRY_CAST(trim(review_useful) AS BIGINT) END
         AS review_useful,
       coalesce(a, b, c, d) AS review_date, review_text
FROM t
