-- Labels of the training corpus (one review per text), as a whole and with exactly round(0.2 n) test rows per label.
WITH corpus AS (
    SELECT arg_min(CASE WHEN stars >= 4 THEN 1 WHEN stars <= 2 THEN 0 ELSE 2 END, review_id) AS label
    FROM reviews WHERE stars IS NOT NULL AND text IS NOT NULL GROUP BY text),
labels AS (SELECT label, count(*) AS n, (2 * count(*) + 5) // 10 AS test FROM corpus GROUP BY label),
parts AS (
    SELECT 'all' AS split, label, n AS c FROM labels
    UNION ALL SELECT 'test', label, test FROM labels
    UNION ALL SELECT 'train', label, n - test FROM labels)
SELECT split, label, c AS review_count,
       ((2000 * c + sum(c) OVER (PARTITION BY split)) // (2 * sum(c) OVER (PARTITION BY split))) / 10.0 AS pct
FROM parts WHERE c > 0
