-- One row per business and distinct trimmed category item.
WITH c AS (SELECT business_id, list_distinct(list_filter(list_transform(string_split(categories, ','),
             lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS items FROM businesses)
SELECT business_id, unnest(items) AS category, len(items)::BIGINT AS category_count
FROM c WHERE len(items) > 0
