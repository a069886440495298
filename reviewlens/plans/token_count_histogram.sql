-- Equal-width histogram (50 bins) of tokens per one-star review; the maximum falls in the last bin.
WITH r AS (SELECT DISTINCT review_id, text FROM reviews WHERE stars = 1 AND text IS NOT NULL),
c AS (SELECT len(regexp_extract_all(text, '[\p{L}\p{Nd}_]+|[^\s\p{Z}]')) AS t FROM r),
b AS (SELECT min(t) AS lo, max(t) AS hi FROM c),
k AS (SELECT CASE WHEN b.hi = b.lo THEN 0 ELSE least(floor((c.t - b.lo) * 50 / (b.hi - b.lo)), 49) END::INT AS bin
      FROM c, b)
SELECT g.bin::INT AS bin, b.lo + g.bin * (b.hi - b.lo) / 50.0 AS lower,
       b.lo + g.bin * (b.hi - b.lo) / 50.0 + (b.hi - b.lo) / 50.0 AS upper,
       count(k.bin) AS review_count
FROM range(50) g(bin) CROSS JOIN b LEFT JOIN k ON k.bin = g.bin
GROUP BY g.bin, b.lo, b.hi ORDER BY g.bin
