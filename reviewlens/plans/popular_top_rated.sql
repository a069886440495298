-- Businesses rated 4.5 or more with over 200 listed reviews, most reviewed first.
SELECT business_id, name, city, state, categories, stars, review_count FROM businesses
WHERE stars >= 4.5 AND review_count > 200 ORDER BY review_count DESC, business_id LIMIT 20
