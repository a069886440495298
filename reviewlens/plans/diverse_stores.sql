-- Businesses with the most distinct categories, then the highest listed review count.
WITH c AS (
  SELECT *, len(list_distinct(list_filter(list_transform(string_split(categories, ','),
           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))) AS category_count
  FROM businesses WHERE categories IS NOT NULL
)
SELECT business_id, name, city, state, categories, category_count::BIGINT AS category_count, review_count, stars
FROM c WHERE category_count > 0
ORDER BY category_count DESC, review_count DESC NULLS LAST, business_id LIMIT 10
