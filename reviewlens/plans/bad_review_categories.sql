-- Top categories among businesses with a review under two stars, one business per name.
WITH hit AS (SELECT DISTINCT b.business_id, b.name, b.categories FROM businesses b
             WHERE b.name IS NOT NULL AND b.business_id IN (SELECT business_id FROM reviews WHERE stars < 2)),
one AS (SELECT * FROM hit WHERE business_id IN (SELECT min(business_id) FROM hit GROUP BY name)),
c AS (SELECT DISTINCT business_id, unnest(list_filter(list_transform(string_split(categories, ','),
        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS category FROM one),
t AS (SELECT category, count(*) AS business_count FROM c GROUP BY category ORDER BY business_count DESC, category LIMIT 15)
SELECT category, business_count,
       round((business_count * 100.0 / (SELECT sum(business_count) FROM t))::DECIMAL(38, 12), 2)::DOUBLE AS share_pct
FROM t ORDER BY business_count DESC, category
