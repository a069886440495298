-- Yearly review counts of businesses named 'Grand Harbor Market Hall', 'Café Lumière' or 'Phở Hạnh Phúc'.
WITH r AS (SELECT DISTINCT review_id, business_id, year(try_strptime(date, '%Y-%m-%d %H:%M:%S'))::INT AS year FROM reviews)
SELECT b.name, r.year, count(*) AS review_count
FROM r JOIN businesses b USING (business_id)
WHERE r.year IS NOT NULL AND b.name IN ('Grand Harbor Market Hall', 'Café Lumière', 'Phở Hạnh Phúc')
GROUP BY 1, 2 ORDER BY 1, 2
