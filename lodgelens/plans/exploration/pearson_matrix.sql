-- The linear correlation of every pair of numeric columns.
SELECT column_a, column_b, count(*) AS n, if(isnan(corr(x, y)), NULL, corr(x, y)) AS r
FROM {{numeric_value_pairs}}
GROUP BY 1, 2
