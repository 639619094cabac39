-- Each run's square confusion matrix on the test split.
WITH tests AS (
    SELECT * FROM {{usable_predictions}} WHERE split_name = 'test'
), labels AS (
    SELECT DISTINCT run_id, unnest([actual, predicted]) AS label FROM tests
)
SELECT run_id, a.label AS actual, p.label AS predicted,
       count(*) FILTER (t.actual = a.label AND t.predicted = p.label) AS row_count,
       count(*) FILTER (t.actual != t.predicted) AS total_errors, total_errors / count(*) AS error_rate
FROM labels AS a JOIN labels AS p USING (run_id) JOIN tests AS t USING (run_id)
GROUP BY 1, 2, 3
