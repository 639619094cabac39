-- Exact distinct counts per column.
SELECT column_name, count(DISTINCT value) AS distinct_values, count(*) AS total_rows,
       distinct_values / total_rows AS ratio, ratio > 0.5 AS is_high, distinct_values < 10 AS is_low,
       ratio BETWEEN 0.1 AND 0.5 AS is_moderate
FROM {{listing_cells}}
GROUP BY column_name
