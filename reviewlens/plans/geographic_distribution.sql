-- The ten city-state pairs with the most businesses.
SELECT city, state, count(*) AS business_count, round(avg(stars)::DECIMAL(38, 12), 2)::DOUBLE AS avg_stars,
       sum(coalesce(review_count, 0))::BIGINT AS total_reviews,
       round((sum(coalesce(review_count, 0))::DOUBLE / count(*))::DECIMAL(38, 12), 2)::DOUBLE AS reviews_per_business
FROM businesses WHERE city IS NOT NULL GROUP BY city, state
ORDER BY business_count DESC, city, state NULLS LAST LIMIT 10
