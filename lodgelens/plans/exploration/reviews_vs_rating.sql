-- The weighted points of review count against rating, and their correlation.
WITH points AS (
    SELECT number_of_reviews, review_scores_rating FROM {{listings_without_nan}}
    WHERE number_of_reviews IS NOT NULL AND review_scores_rating IS NOT NULL
), overall AS (
    SELECT corr(number_of_reviews, review_scores_rating) AS r FROM points
)
SELECT number_of_reviews, review_scores_rating, count(*) AS listing_count,
       CASE WHEN number_of_reviews > 0 THEN log10(number_of_reviews) END AS log10_reviews,
       (SELECT r FROM overall WHERE NOT isnan(r)) AS pearson_r
FROM points
GROUP BY 1, 2
