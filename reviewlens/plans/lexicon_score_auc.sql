-- AUC of the word-list score, positive (>= 4 stars) against negative (<= 2), ties counting half.
WITH r AS (SELECT DISTINCT review_id, stars, text FROM reviews WHERE stars IS NOT NULL AND stars != 3),
s AS (SELECT CASE WHEN stars >= 4 THEN 1 ELSE 0 END AS label, CASE WHEN text IS NULL THEN 0.5 WHEN ((length(lower(text)) - length(replace(lower(text), 'amazing', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'awesome', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'best', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'delicious', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'enjoyed', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'excellent', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'fantastic', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'friendly', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'great', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'highly', ''))) // 6 + (length(lower(text)) - length(replace(lower(text), 'love', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'outstanding', ''))) // 11 + (length(lower(text)) - length(replace(lower(text), 'perfect', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'recommend', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'wonderful', ''))) // 9) + ((length(lower(text)) - length(replace(lower(text), 'avoid', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'awful', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'bad', ''))) // 3 + (length(lower(text)) - length(replace(lower(text), 'dirty', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'disappointing', ''))) // 13 + (length(lower(text)) - length(replace(lower(text), 'disgusting', ''))) // 10 + (length(lower(text)) - length(replace(lower(text), 'hate', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'horrible', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'never', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'overpriced', ''))) // 10 + (length(lower(text)) - length(replace(lower(text), 'poor', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'rude', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'slow', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'terrible', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'worst', ''))) // 5) = 0 THEN 0.5
            ELSE ((length(lower(text)) - length(replace(lower(text), 'amazing', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'awesome', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'best', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'delicious', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'enjoyed', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'excellent', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'fantastic', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'friendly', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'great', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'highly', ''))) // 6 + (length(lower(text)) - length(replace(lower(text), 'love', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'outstanding', ''))) // 11 + (length(lower(text)) - length(replace(lower(text), 'perfect', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'recommend', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'wonderful', ''))) // 9)::DOUBLE / (((length(lower(text)) - length(replace(lower(text), 'amazing', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'awesome', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'best', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'delicious', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'enjoyed', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'excellent', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'fantastic', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'friendly', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'great', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'highly', ''))) // 6 + (length(lower(text)) - length(replace(lower(text), 'love', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'outstanding', ''))) // 11 + (length(lower(text)) - length(replace(lower(text), 'perfect', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'recommend', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'wonderful', ''))) // 9) + ((length(lower(text)) - length(replace(lower(text), 'avoid', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'awful', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'bad', ''))) // 3 + (length(lower(text)) - length(replace(lower(text), 'dirty', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'disappointing', ''))) // 13 + (length(lower(text)) - length(replace(lower(text), 'disgusting', ''))) // 10 + (length(lower(text)) - length(replace(lower(text), 'hate', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'horrible', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'never', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'overpriced', ''))) // 10 + (length(lower(text)) - length(replace(lower(text), 'poor', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'rude', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'slow', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'terrible', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'worst', ''))) // 5)) END AS score FROM r),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM s GROUP BY score),
c AS (SELECT score, p, n, coalesce(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT (SELECT count(*) FILTER (WHERE label = 1) FROM s) AS positives,
       (SELECT count(*) FILTER (WHERE label = 0) FROM s) AS negatives,
       sum(p * (below + 0.5 * n)) / ((SELECT count(*) FILTER (WHERE label = 1) FROM s)::DOUBLE
                                    * (SELECT count(*) FILTER (WHERE label = 0) FROM s)) AS auc
FROM c
