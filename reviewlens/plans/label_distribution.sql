-- Label counts and shares overall and per split; each label has exactly round(0.2 n) test rows.
WITH r AS (SELECT DISTINCT review_id, stars FROM reviews WHERE stars IS NOT NULL),
l AS (SELECT CASE WHEN stars >= 4 THEN 1 WHEN stars <= 2 THEN 0 ELSE 2 END AS label, count(*) AS n FROM r GROUP BY 1),
s AS (SELECT 'all' AS split, label, n AS count FROM l
      UNION ALL SELECT 'test', label, floor(0.2 * n + 0.5)::BIGINT FROM l
      UNION ALL SELECT 'train', label, n - floor(0.2 * n + 0.5)::BIGINT FROM l)
SELECT split, label::INT AS label, count,
       round((count * 100.0 / sum(count) OVER (PARTITION BY split))::DECIMAL(38, 12), 2)::DOUBLE AS pct
FROM s ORDER BY split, label
