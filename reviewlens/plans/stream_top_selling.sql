-- Per UTC day of event time, the ten businesses with the most streamed reviews and their mean rating.
-- A record counts unless its event time trails the latest event time of strictly earlier arrivals by
-- more than one day; each review_id counts once.
WITH m AS (SELECT timestamp AS arrival, try(decode(value)) AS v FROM review_messages WHERE topic = 'review'),
j AS (SELECT arrival, v::JSON AS doc FROM m WHERE v IS NOT NULL AND json_valid(v)),
e AS (SELECT arrival, unnest(CASE json_type(doc) WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN json_extract(doc, '$[*]')
                                  ELSE []::JSON[] END) AS rec FROM j),
o AS (SELECT arrival, json_extract_string(rec, '$.review_id') AS review_id,
             json_extract_string(rec, '$.business_id') AS business_id,
             CASE WHEN json_type(rec, '$.stars') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  THEN json_extract(rec, '$.stars')::DOUBLE END AS stars,
             CASE WHEN json_type(rec, '$.date') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(rec, '$.date'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                  THEN try_strptime(json_extract_string(rec, '$.date'), '%Y-%m-%d %H:%M:%S') END AS ts
      FROM e WHERE json_type(rec) = 'OBJECT'),
k AS (SELECT * FROM o WHERE ts IS NOT NULL),
a AS (SELECT arrival, max(ts) AS m FROM k GROUP BY arrival),
h AS (SELECT arrival, max(m) OVER (ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw FROM a),
kept AS (SELECT DISTINCT k.review_id, k.business_id, k.stars, k.ts FROM k JOIN h USING (arrival)
         WHERE h.hw IS NULL OR k.ts >= h.hw - INTERVAL 1 DAY),
s AS (SELECT date_trunc('day', ts) AS window_start, business_id, count(*) AS n, avg(stars) AS mean
      FROM kept GROUP BY 1, 2),
r AS (SELECT s.*, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, mean DESC NULLS LAST, business_id) AS rk
      FROM s WHERE business_id IN (SELECT business_id FROM businesses))
SELECT r.window_start::TIMESTAMP AS window_start, (r.window_start + INTERVAL 1 DAY)::TIMESTAMP AS window_end,
       b.business_id, b.name, b.city, b.state, b.categories, r.n AS review_count,
       round(r.mean::DECIMAL(38, 12), 2)::DOUBLE AS avg_rating, r.rk::INT AS rank
FROM r JOIN businesses b USING (business_id) WHERE r.rk <= 10
