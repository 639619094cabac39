-- Counts, centre, spread, quartiles and shape of each numeric column.
SELECT *, CASE WHEN skewness > 2 THEN 'heavily_right_skewed' WHEN skewness > 1 THEN 'right_skewed'
               WHEN skewness < -1 THEN 'left_skewed' ELSE 'approximately_symmetric' END AS shape
FROM (
    SELECT column_name, count(*) AS value_count, (SELECT count(*) FROM listings) - count(*) AS null_count,
           avg(value) AS mean, stddev_samp(value) AS sd, min(value) AS min_value,
           quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
           max(value) AS max_value, q3 - q1 AS iqr,
           CASE WHEN sd = 0 AND value_count > 2 THEN 0 ELSE skewness(value) END AS skewness,
           CASE WHEN sd = 0 AND value_count > 3 THEN 0 ELSE kurtosis(value) END AS kurtosis
    FROM {{numeric_values}}
    GROUP BY column_name
)
