-- Row counts, null keys, unparseable dates and distinct reviewed businesses per table.
WITH t AS (
  SELECT 'businesses' AS table_name, count(*) AS row_count, count(*) - count(business_id) AS null_key_count,
         0::BIGINT AS bad_date_count, NULL::BIGINT AS distinct_businesses FROM businesses
  UNION ALL
  SELECT 'reviews', count(*), count(*) - count(review_id),
         count(*) FILTER (WHERE try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL), count(DISTINCT business_id) FROM reviews
  UNION ALL
  SELECT 'reviewers', count(*), count(*) - count(user_id),
         count(*) FILTER (WHERE try_strptime(yelping_since, '%Y-%m-%d %H:%M:%S') IS NULL), NULL FROM reviewers)
SELECT *, CASE WHEN null_key_count > 0 THEN 'fail' WHEN bad_date_count > 0 THEN 'warn' ELSE 'ok' END AS status FROM t
