-- Streamed review records per calendar month of event time, each review_id once.
-- Payloads: an object is one record, an array gives its object elements, anything else none.
WITH m AS (SELECT try(decode(value)) AS v FROM review_messages WHERE topic = 'review'),
j AS (SELECT v::JSON AS doc FROM m WHERE v IS NOT NULL AND json_valid(v)),
e AS (SELECT unnest(CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN json_extract(doc, '$[*]')
                         ELSE []::JSON[] END) AS rec FROM j),
r AS (SELECT DISTINCT json_extract_string(rec, '$.review_id') AS review_id,
                      CASE WHEN json_type(rec, '$.date') = 'VARCHAR' THEN json_extract_string(rec, '$.date') END AS date
      FROM e WHERE json_type(rec) = 'OBJECT'),
t AS (SELECT review_id, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                              THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS ts FROM r)
SELECT year(ts)::INT AS year, month(ts)::INT AS month, count(DISTINCT review_id) AS review_count
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
