-- Weekly review series of every business with neighbours, growth, moving mean and running total.
WITH r AS (SELECT DISTINCT review_id, business_id, stars,
                  try_strptime(date, '%Y-%m-%d %H:%M:%S')::DATE AS d FROM reviews),
w AS (SELECT business_id, DATE '1970-01-01' + (floor((d - DATE '1970-01-01') / 7) * 7)::INT AS week_start,
             count(*) AS weekly_count, avg(stars) AS weekly_avg_stars
      FROM r WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT business_id, week_start, weekly_count, weekly_avg_stars,
       lag(weekly_count) OVER s AS prev_week_count, lead(weekly_count) OVER s AS next_week_count,
       coalesce((weekly_count - lag(weekly_count) OVER s)::DOUBLE / lag(weekly_count) OVER s, 0.0) AS growth_rate,
       avg(weekly_count) OVER (s ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS avg_last_4_weeks,
       sum(weekly_count) OVER (s ROWS UNBOUNDED PRECEDING)::BIGINT AS cumulative_reviews,
       (row_number() OVER s)::INT AS week_number
FROM w WINDOW s AS (PARTITION BY business_id ORDER BY week_start)
