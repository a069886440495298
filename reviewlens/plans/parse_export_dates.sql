-- Export dates parsed by the first matching format (whole string, two-digit fields, real dates).
WITH t AS (
  SELECT row_index, review_date,
         CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(review_date, '%Y-%m-%d %H:%M:%S') END AS a,
         CASE WHEN regexp_full_match(review_date, '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(review_date, '%Y-%m-%d') END AS b,
         CASE WHEN regexp_full_match(review_date, '\d{2}/\d{2}/\d{4}')
              THEN try_strptime(review_date, '%m/%d/%Y') END AS c,
         CASE WHEN regexp_full_match(review_date, '\d{2}/\d{2}/\d{4}')
              THEN try_strptime(review_date, '%d/%m/%Y') END AS d
  FROM review_export)
SELECT row_index, review_date, coalesce(a, b, c, d) AS parsed,
       CASE WHEN a IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' WHEN b IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN c IS NOT NULL THEN 'MM/dd/yyyy' WHEN d IS NOT NULL THEN 'dd/MM/yyyy' END AS pattern
FROM t
