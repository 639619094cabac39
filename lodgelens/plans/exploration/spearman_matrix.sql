-- The correlation of mean ranks for every pair of numeric columns.
SELECT column_a, column_b, count(*) AS n, if(isnan(corr(x_rank, y_rank)), NULL, corr(x_rank, y_rank)) AS rho
FROM (
    SELECT column_a, column_b,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank, (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM {{numeric_value_pairs}}
    WINDOW by_x AS (PARTITION BY column_a, column_b ORDER BY x), by_y AS (PARTITION BY column_a, column_b ORDER BY y)
)
GROUP BY 1, 2
