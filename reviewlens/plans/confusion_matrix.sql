-- Actual three-class labels against the word-list prediction (above 0.5: 1, below: 0, equal: 2).
WITH r AS (SELECT DISTINCT review_id, stars, text FROM reviews WHERE stars IS NOT NULL),
s AS (SELECT CASE WHEN stars >= 4 THEN 1 WHEN stars <= 2 THEN 0 ELSE 2 END AS actual,
             CASE WHEN text IS NULL THEN 0.5 WHEN ((length(lower(text)) - length(replace(lower(text), 'amazing', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'awesome', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'best', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'delicious', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'enjoyed', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'excellent', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'fantastic', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'friendly', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'great', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'highly', ''))) // 6 + (length(lower(text)) - length(replace(lower(text), 'love', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'outstanding', ''))) // 11 + (length(lower(text)) - length(replace(lower(text), 'perfect', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'recommend', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'wonderful', ''))) // 9) + ((length(lower(text)) - length(replace(lower(text), 'avoid', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'awful', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'bad', ''))) // 3 + (length(lower(text)) - length(replace(lower(text), 'dirty', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'disappointing', ''))) // 13 + (length(lower(text)) - length(replace(lower(text), 'disgusting', ''))) // 10 + (length(lower(text)) - length(replace(lower(text), 'hate', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'horrible', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'never', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'overpriced', ''))) // 10 + (length(lower(text)) - length(replace(lower(text), 'poor', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'rude', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'slow', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'terrible', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'worst', ''))) // 5) = 0 THEN 0.5
            ELSE ((length(lower(text)) - length(replace(lower(text), 'amazing', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'awesome', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'best', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'delicious', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'enjoyed', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'excellent', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'fantastic', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'friendly', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'great', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'highly', ''))) // 6 + (length(lower(text)) - length(replace(lower(text), 'love', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'outstanding', ''))) // 11 + (length(lower(text)) - length(replace(lower(text), 'perfect', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'recommend', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'wonderful', ''))) // 9)::DOUBLE / (((length(lower(text)) - length(replace(lower(text), 'amazing', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'awesome', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'best', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'delicious', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'enjoyed', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'excellent', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'fantastic', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'friendly', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'great', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'highly', ''))) // 6 + (length(lower(text)) - length(replace(lower(text), 'love', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'outstanding', ''))) // 11 + (length(lower(text)) - length(replace(lower(text), 'perfect', ''))) // 7 + (length(lower(text)) - length(replace(lower(text), 'recommend', ''))) // 9 + (length(lower(text)) - length(replace(lower(text), 'wonderful', ''))) // 9) + ((length(lower(text)) - length(replace(lower(text), 'avoid', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'awful', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'bad', ''))) // 3 + (length(lower(text)) - length(replace(lower(text), 'dirty', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'disappointing', ''))) // 13 + (length(lower(text)) - length(replace(lower(text), 'disgusting', ''))) // 10 + (length(lower(text)) - length(replace(lower(text), 'hate', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'horrible', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'never', ''))) // 5 + (length(lower(text)) - length(replace(lower(text), 'overpriced', ''))) // 10 + (length(lower(text)) - length(replace(lower(text), 'poor', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'rude', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'slow', ''))) // 4 + (length(lower(text)) - length(replace(lower(text), 'terrible', ''))) // 8 + (length(lower(text)) - length(replace(lower(text), 'worst', ''))) // 5)) END AS score FROM r),
p AS (SELECT actual, CASE WHEN score > 0.5 THEN 1 WHEN score < 0.5 THEN 0 ELSE 2 END AS predicted FROM s),
grid AS (SELECT a AS actual, b AS predicted FROM range(3) t(a), range(3) u(b))
SELECT grid.actual::INT AS actual, grid.predicted::INT AS predicted, count(p.actual) AS count
FROM grid LEFT JOIN p ON grid.actual = p.actual AND grid.predicted = p.predicted
GROUP BY 1, 2 ORDER BY 1, 2
