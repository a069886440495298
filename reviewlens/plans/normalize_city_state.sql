-- 'City, ST' from the first two comma parts of the city (trimmed); no comma: unchanged; null: 'Unknown'.
SELECT business_id, city,
       CASE WHEN city IS NULL THEN 'Unknown'
            WHEN strpos(city, ',') > 0 THEN
              regexp_replace(split_part(city, ',', 1), '^\s+|\s+$', '', 'g') || ', ' ||
              regexp_replace(split_part(city, ',', 2), '^\s+|\s+$', '', 'g')
            ELSE city END AS location
FROM businesses
