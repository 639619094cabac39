-- Count, mean, deviation, extremes and quartiles of each numeric column after cleaning.
SELECT column_name, count(*) AS value_count, avg(value) AS mean, stddev_samp(value) AS sd,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM {{clean_listings}}
UNPIVOT (value FOR column_name IN (
    price, accommodates, bathrooms, bedrooms, beds, number_of_reviews,
    host_response_rate, review_scores_rating, latitude, longitude
))
GROUP BY column_name
