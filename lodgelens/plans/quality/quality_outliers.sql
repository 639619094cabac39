-- Outliers by quartile fences and by standard score.
WITH measured AS (
    SELECT * FROM {{numeric_values}} WHERE column_name NOT IN ('latitude', 'longitude')
), spread AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           avg(value) AS mean, stddev_pop(value) AS sd
    FROM measured GROUP BY column_name
), judged AS (
    SELECT *, value < lower_fence - 1e-9 OR value > upper_fence + 1e-9 AS is_beyond
    FROM measured JOIN spread USING (column_name)
)
SELECT column_name, count(*) AS checked, lower_fence, upper_fence,
       count(*) FILTER (is_beyond) AS iqr_outliers, 100 * iqr_outliers / checked AS iqr_pct,
       count(*) FILTER (sd > 0 AND abs(value - mean) > 3 * sd) AS z_outliers, 100 * z_outliers / checked AS z_pct,
       coalesce(list_sort(list(DISTINCT value) FILTER (is_beyond))[:10], []) AS examples,
       CASE WHEN round(iqr_pct, 3) <= 5 AND round(z_pct, 3) <= 5 THEN 'PASS' ELSE 'FAIL' END AS status
FROM judged
GROUP BY column_name, lower_fence, upper_fence
