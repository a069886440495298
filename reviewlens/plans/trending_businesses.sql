-- Business-weeks since 2024-12-01 that grew over 10% on the previous non-empty week
-- (reviews since 2024-10-02), densely ranked by growth.
WITH r AS (SELECT DISTINCT review_id, business_id,
                  try_strptime(date, '%Y-%m-%d %H:%M:%S')::DATE AS d FROM reviews),
w AS (SELECT business_id, DATE '1970-01-01' + (floor((d - DATE '1970-01-01') / 7) * 7)::INT AS week_start,
             count(*) AS weekly_count
      FROM r WHERE d >= DATE '2024-10-02' GROUP BY 1, 2),
f AS (SELECT *, lag(weekly_count) OVER (PARTITION BY business_id ORDER BY week_start) AS prev_week_count,
             avg(weekly_count) OVER (PARTITION BY business_id ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS a4,
             sum(weekly_count) OVER (PARTITION BY business_id ORDER BY week_start ROWS UNBOUNDED PRECEDING)::BIGINT AS cumulative_reviews
      FROM w),
g AS (SELECT *, (weekly_count - prev_week_count)::DOUBLE / prev_week_count AS growth FROM f
      WHERE week_start >= DATE '2024-12-01' AND prev_week_count IS NOT NULL
        AND (weekly_count - prev_week_count)::DOUBLE / prev_week_count > 0.1
        AND business_id IN (SELECT business_id FROM businesses)),
k AS (SELECT *, dense_rank() OVER (ORDER BY growth DESC) AS trend_rank FROM g)
SELECT b.business_id, b.name, b.city, b.state, b.categories, k.week_start, k.weekly_count, k.prev_week_count,
       round(k.growth::DECIMAL(38, 12), 3)::DOUBLE AS growth_rate,
       round(k.a4::DECIMAL(38, 12), 1)::DOUBLE AS avg_last_4_weeks, k.cumulative_reviews,
       k.trend_rank::INT AS trend_rank
FROM k JOIN businesses b USING (business_id) WHERE k.trend_rank <= 10
