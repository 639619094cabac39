-- The listings with their rating class and, beside the city as written, its proper name.
SELECT l.*, coalesce(a.city, l.city) AS proper_city,
       CASE WHEN review_scores_rating NOT BETWEEN 0 AND 5 THEN NULL
            WHEN review_scores_rating < 3 THEN 'Low Rating'
            WHEN review_scores_rating < 4.51 THEN 'Medium Rating'
            WHEN review_scores_rating < 4.91 THEN 'High Rating'
            WHEN review_scores_rating <= 5 THEN 'Very High Rating' END AS rating_category
FROM {{listings_without_nan}} AS l
LEFT JOIN city_aliases AS a ON l.city = a.spelling
