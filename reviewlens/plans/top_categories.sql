-- The 20 categories whose businesses received the most reviews.
WITH r AS (SELECT DISTINCT review_id, business_id FROM reviews),
c AS (SELECT DISTINCT business_id, unnest(list_filter(list_transform(string_split(categories, ','),
        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS category FROM businesses)
SELECT category, count(*) AS total_reviews
FROM r JOIN c USING (business_id) GROUP BY category
ORDER BY total_reviews DESC, category LIMIT 20
