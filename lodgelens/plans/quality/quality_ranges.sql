-- Values outside their column's valid range.
WITH limits(column_name, valid_min, valid_max) AS (
    VALUES ('price', 10::DOUBLE, 10000::DOUBLE), ('review_scores_rating', 0, 5), ('accommodates', 1, 16),
           ('bathrooms', 0, 10), ('bedrooms', 0, 12), ('beds', 0, 20), ('number_of_reviews', 0, 10000),
           ('host_response_rate', 0, 100), ('latitude', 24, 50), ('longitude', -125, -66)
)
SELECT column_name, valid_min, valid_max, count(value) AS checked,
       count(*) FILTER (value < valid_min OR value > valid_max) AS violations,
       coalesce(100 * violations / nullif(checked, 0), 0) AS violation_pct,
       CASE WHEN round(violation_pct, 3) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM limits LEFT JOIN {{numeric_values}} USING (column_name)
GROUP BY 1, 2, 3
