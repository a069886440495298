-- Per top city, the top category with the highest mean review rating.
WITH r AS (SELECT DISTINCT review_id, business_id, stars FROM reviews),
c AS (SELECT DISTINCT business_id, unnest(list_filter(list_transform(string_split(categories, ','),
        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS category FROM businesses),
tc AS (SELECT category FROM c GROUP BY category ORDER BY count(*) DESC, category LIMIT 10),
tcity AS (SELECT city FROM businesses WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 5),
bc AS (SELECT c.business_id, c.category, b.city FROM c JOIN businesses b USING (business_id)
       WHERE c.category IN (SELECT category FROM tc) AND b.city IN (SELECT city FROM tcity)),
cells AS (SELECT bc.category, bc.city, avg(r.stars) AS mean, count(*) AS review_count,
                 count(DISTINCT bc.business_id) AS business_count
          FROM bc JOIN r USING (business_id) GROUP BY 1, 2)
, k AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY mean DESC NULLS LAST, category) AS rn FROM cells)
SELECT city, category AS best_category, round(mean::DECIMAL(38, 12), 2)::DOUBLE AS avg_stars, review_count FROM k WHERE rn = 1 ORDER BY city
