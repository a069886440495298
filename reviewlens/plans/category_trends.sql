-- Monthly review count and mean rating per category, with growth over its previous active month.
WITH r AS (SELECT DISTINCT review_id, business_id, stars, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS ts FROM reviews),
c AS (SELECT DISTINCT business_id, unnest(list_filter(list_transform(string_split(categories, ','),
        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS category FROM businesses),
m AS (SELECT category, year(ts)::INT AS year, month(ts)::INT AS month, count(*) AS review_count, avg(stars) AS mean
      FROM r JOIN c USING (business_id) WHERE ts IS NOT NULL GROUP BY 1, 2, 3)
SELECT category, year, month, review_count, round(mean::DECIMAL(38, 12), 2)::DOUBLE AS avg_stars,
       round(((review_count - lag(review_count) OVER w) * 100.0 / lag(review_count) OVER w)::DECIMAL(38, 12), 2)::DOUBLE AS growth_pct
FROM m WINDOW w AS (PARTITION BY category ORDER BY year, month)
