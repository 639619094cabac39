-- The columns that have missing values, worst first.
SELECT column_name, count(*) - count(value) AS missing_count, 100 * missing_count / count(*) AS missing_pct,
       (row_number() OVER (ORDER BY missing_count DESC, column_name))::INTEGER AS missing_rank
FROM {{listing_cells}}
GROUP BY column_name
HAVING missing_count > 0
