-- Most frequent categories among businesses rated 4.5 or more with over 200 listed reviews.
WITH c AS (SELECT DISTINCT business_id, unnest(list_filter(list_transform(string_split(categories, ','),
        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS category
      FROM businesses WHERE stars >= 4.5 AND review_count > 200)
SELECT category, count(*) AS business_count FROM c GROUP BY category ORDER BY business_count DESC, category LIMIT 15
