-- Each filled value of a capped column with its bounds, which are null where the column is not capped.
WITH long AS (
    SELECT row_id, column_name, value,
           quantile_cont(value, 0.25) OVER own AS q1, quantile_cont(value, 0.75) OVER own AS q3
    FROM {{filled_listings}}
    UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (price, accommodates, bathrooms, bedrooms, beds, number_of_reviews)
    )
    WINDOW own AS (PARTITION BY column_name)
)
SELECT row_id, column_name, value,
       CASE WHEN column_name = 'price' THEN 10 WHEN q3 - q1 >= 0.01 THEN q1 - 1.5 * (q3 - q1) END AS low,
       CASE WHEN column_name = 'price' THEN 10000 WHEN q3 - q1 >= 0.01 THEN q3 + 1.5 * (q3 - q1) END AS high
FROM long
