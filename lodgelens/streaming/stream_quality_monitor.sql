-- Per city, the listings that break each monitored rule.
SELECT city, count(*) AS row_count,
       count(*) FILTER (price IS NULL OR city IS NULL OR property_type IS NULL) AS missing_critical,
       count(*) FILTER (review_scores_rating IS NULL) AS missing_rating,
       count(*) FILTER (price NOT BETWEEN 10 AND 10000) AS bad_price,
       count(*) FILTER (review_scores_rating NOT BETWEEN 0 AND 5) AS bad_rating,
       count(*) FILTER (beds < bedrooms) AS too_few_beds,
       row_count - count(*) FILTER (latitude BETWEEN 24 AND 50 AND longitude BETWEEN -125 AND -66) AS outside_box
FROM {{listings_by_proper_city}}
GROUP BY city
