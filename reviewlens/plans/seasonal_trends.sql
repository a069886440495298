-- Reviews per month of the year with the season's top category and a seasonality index.
WITH r AS (SELECT DISTINCT review_id, business_id, stars, month(try_strptime(date, '%Y-%m-%d %H:%M:%S'))::INT AS month
           FROM reviews),
s AS (SELECT *, CASE WHEN month IN (12, 1, 2) THEN 'Winter' WHEN month IN (3, 4, 5) THEN 'Spring'
                     WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS season FROM r WHERE month IS NOT NULL),
c AS (SELECT DISTINCT business_id, unnest(list_filter(list_transform(string_split(categories, ','),
        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS category FROM businesses),
sc AS (SELECT season, category, count(*) AS n FROM s JOIN c USING (business_id) GROUP BY 1, 2),
best AS (SELECT season, category AS top_category FROM
         (SELECT *, row_number() OVER (PARTITION BY season ORDER BY n DESC, category) AS rn FROM sc) WHERE rn = 1),
tot AS (SELECT season, count(*) AS t FROM s GROUP BY season),
idx AS (SELECT round(((max(t) - min(t)) * 100.0 / min(t))::DECIMAL(38, 12), 2)::DOUBLE AS seasonality_index FROM tot),
m AS (SELECT season, month, count(*) AS review_count, avg(stars) AS mean FROM s GROUP BY 1, 2)
SELECT m.season, m.month, m.review_count, round(m.mean::DECIMAL(38, 12), 2)::DOUBLE AS avg_stars,
       best.top_category, idx.seasonality_index
FROM m LEFT JOIN best USING (season), idx ORDER BY m.month
