-- Well-rated businesses with 10 to 50 listed reviews, scored by stars and volume.
SELECT business_id, name, city, state, categories, stars, review_count,
       stars * log10(review_count + 1) * 10 AS gem_score
FROM businesses WHERE stars >= 4.0 AND review_count BETWEEN 10 AND 50
ORDER BY gem_score DESC, business_id
