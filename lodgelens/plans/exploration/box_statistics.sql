-- Quartiles, whiskers and the points beyond them, per city and measure.
WITH measured AS (
    SELECT city, measure, value
    FROM {{listings_by_proper_city}} UNPIVOT (value FOR measure IN (price, review_scores_rating, number_of_reviews))
), boxes AS (
    SELECT city, measure, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM measured GROUP BY city, measure
)
SELECT city, measure, count(*) AS value_count, least(min(value) FILTER (value >= low), q1) AS low_whisker,
       q1, median, q3, greatest(max(value) FILTER (value <= high), q3) AS high_whisker,
       count(*) FILTER (value < low) AS low_outliers, count(*) FILTER (value > high) AS high_outliers
FROM measured JOIN boxes USING (city, measure)
GROUP BY city, measure, q1, median, q3
