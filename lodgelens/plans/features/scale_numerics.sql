-- Three columns by standard score and by range.
WITH scaled AS (
    SELECT row_id, column_name,
           (value - avg(value) OVER own) / coalesce(nullif(stddev_pop(value) OVER own, 0), 1) AS standard,
           (value - min(value) OVER own) / coalesce(nullif(max(value) OVER own - min(value) OVER own, 0), 1) AS minmax
    FROM {{numeric_values}}
    WINDOW own AS (PARTITION BY column_name)
)
SELECT *
FROM (SELECT row_id, column_name, standard, minmax FROM listings LEFT JOIN scaled USING (row_id))
PIVOT (
    max(standard) AS standard, max(minmax) AS minmax
    FOR column_name IN ('price', 'accommodates', 'number_of_reviews' AS reviews)
)
