-- The features ranked by their correlation with the rating.
SELECT feature, count(*) AS n,
       if(isnan(corr(value, review_scores_rating)), NULL, corr(value, review_scores_rating)) AS r,
       (row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature_position))::INTEGER AS feature_rank,
       coalesce(abs(r) > 0.1, false) AS is_strong
FROM {{feature_values}}
GROUP BY feature, feature_position
