-- The dashboard's headline figures.
SELECT count(*) AS listing_count, avg(review_scores_rating) AS mean_rating,
       median(review_scores_rating) AS median_rating, avg(price) AS mean_price,
       avg(accommodates) AS mean_capacity, 100 * avg((review_scores_rating >= 4.51)::INTEGER) AS high_rated_pct,
       count(*) FILTER (rating_category = 'Low Rating') AS low_count,
       count(*) FILTER (rating_category = 'Medium Rating') AS medium_count,
       count(*) FILTER (rating_category = 'High Rating') AS high_count,
       count(*) FILTER (rating_category = 'Very High Rating') AS very_high_count
FROM {{classed_clean_listings}}
