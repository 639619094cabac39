-- Rated listings by rating tertile.
SELECT row_id, review_scores_rating,
       CASE WHEN review_scores_rating < low_cut - 1e-9 THEN 'Low'
            WHEN review_scores_rating < high_cut - 1e-9 THEN 'Medium' ELSE 'High' END AS tertile,
       low_cut, high_cut
FROM (
    SELECT *, quantile_cont(review_scores_rating, 0.33) OVER () AS low_cut,
           quantile_cont(review_scores_rating, 0.67) OVER () AS high_cut
    FROM {{listings_without_nan}}
    WHERE review_scores_rating IS NOT NULL
)
