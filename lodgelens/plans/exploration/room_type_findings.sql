-- Price, rating and the mix of rating classes per room type.
SELECT room_type, count(*) AS listing_count,
       avg(price) AS mean_price, median(price) AS median_price, stddev_samp(price) AS price_sd,
       avg(review_scores_rating) AS mean_rating, median(review_scores_rating) AS median_rating,
       stddev_samp(review_scores_rating) AS rating_sd,
       100 * avg((rating_category = 'Low Rating')::INTEGER) AS low_pct,
       100 * avg((rating_category = 'Medium Rating')::INTEGER) AS medium_pct,
       100 * avg((rating_category = 'High Rating')::INTEGER) AS high_pct,
       100 * avg((rating_category = 'Very High Rating')::INTEGER) AS very_high_pct,
       (row_number() OVER (ORDER BY mean_price DESC, room_type))::INTEGER AS price_rank
FROM {{classed_clean_listings}}
GROUP BY room_type
