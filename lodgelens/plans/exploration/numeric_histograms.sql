-- Equal-width histograms of the numeric columns, empty bins included.
WITH measured AS {{numeric_values}}, spans AS (
    SELECT column_name, count(*) AS total, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS margin,
           CASE WHEN column_name = 'review_scores_rating' THEN 50 ELSE 30 END AS bins,
           min(value) - margin AS low, (max(value) + margin - low) / bins AS width
    FROM measured GROUP BY column_name
), edges AS (
    SELECT *, low + (bin_no - 1) * width AS lower_edge, low + bin_no * width AS upper_edge
    FROM (SELECT *, unnest(generate_series(1, bins))::INTEGER AS bin_no FROM spans)
)
SELECT e.column_name, bin_no, lower_edge, upper_edge, count(value) AS row_count, row_count / total / width AS density
FROM edges AS e
LEFT JOIN measured AS m
    ON m.column_name = e.column_name AND value >= lower_edge - 1e-9 AND (value < upper_edge - 1e-9 OR bin_no = bins)
GROUP BY e.column_name, bin_no, lower_edge, upper_edge, total, width
