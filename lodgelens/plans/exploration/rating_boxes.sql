-- Quartiles, whiskers and the ratings beyond them, per value of each text feature of the cleaned listings.
WITH rated AS (
    SELECT feature, value_text, review_scores_rating AS rating
    FROM {{clean_listings}} UNPIVOT (value_text FOR feature IN (property_type, room_type, city, neighbourhood))
), boxes AS (
    SELECT feature, value_text, quantile_cont(rating, 0.25) AS q1, median(rating) AS median,
           quantile_cont(rating, 0.75) AS q3, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM rated GROUP BY feature, value_text
)
SELECT feature, value_text, count(*) AS value_count, least(min(rating) FILTER (rating >= low), q1) AS low_whisker,
       q1, median, q3, greatest(max(rating) FILTER (rating <= high), q3) AS high_whisker,
       count(*) FILTER (rating < low) AS low_outliers, count(*) FILTER (rating > high) AS high_outliers
FROM rated JOIN boxes USING (feature, value_text)
GROUP BY feature, value_text, q1, median, q3
