-- Null count and share of every review column, repeated rows included.
WITH c AS (SELECT count(*) AS total_rows,
                  count(*) - count(review_id) AS review_id, count(*) - count(user_id) AS user_id,
                  count(*) - count(business_id) AS business_id, count(*) - count(stars) AS stars,
                  count(*) - count(useful) AS useful, count(*) - count(funny) AS funny,
                  count(*) - count(cool) AS cool, count(*) - count(text) AS text, count(*) - count(date) AS date
           FROM reviews),
u AS (UNPIVOT c ON review_id, user_id, business_id, stars, useful, funny, cool, text, date
      INTO NAME column_name VALUE null_count)
SELECT column_name, null_count,
       round((null_count * 100.0 / total_rows)::DECIMAL(38, 12), 2)::DOUBLE AS null_pct, total_rows FROM u
