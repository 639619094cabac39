-- Uncapped prices per city, ranked by their median.
SELECT city, count(*) AS listing_count, avg(price) AS mean_price, stddev_samp(price) AS price_sd,
       min(price) AS min_price, quantile_cont(price, 0.25) AS q1, median(price) AS median_price,
       quantile_cont(price, 0.75) AS q3, max(price) AS max_price,
       (row_number() OVER (ORDER BY round(median_price, 6) DESC, city))::INTEGER AS price_rank
FROM {{listings_by_proper_city}}
WHERE city IS NOT NULL AND price IS NOT NULL
GROUP BY city
