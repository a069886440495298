-- One row per distinct review text with the smallest review id carrying it.
SELECT min(review_id) AS review_id, text FROM reviews WHERE text IS NOT NULL GROUP BY text
