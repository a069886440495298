-- Per review: days since the user's previous review, running frequency and last-five mean.
WITH r AS (SELECT DISTINCT review_id, user_id, stars, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS ts FROM reviews),
o AS (SELECT review_id, user_id, ts::DATE AS review_date, stars,
             (ts::DATE - lag(ts::DATE) OVER u)::INT AS days_since_previous,
             row_number() OVER u AS review_number,
             min(ts::DATE) OVER (PARTITION BY user_id) AS first_d,
             avg(stars) OVER (u ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS avg_rating_last_5
      FROM r WHERE ts IS NOT NULL
      WINDOW u AS (PARTITION BY user_id ORDER BY ts, review_id))
SELECT review_id, user_id, review_date, days_since_previous, review_number,
       review_number / ((review_date - first_d) / 7.0 + 1) AS review_frequency, avg_rating_last_5,
       coalesce(days_since_previous <= 1, false) AS is_consecutive
FROM o
