-- Over-promising and underselling, per run and split.
SELECT run_id, split_name, count(*) AS n, avg((gap > 0)::INTEGER) AS over_promise_rate,
       avg((gap < 0)::INTEGER) AS undersell_rate, avg((abs(gap) = 2)::INTEGER) AS severe_misclassification_rate,
       coalesce(avg((gap = 0)::INTEGER) FILTER (actual = 'Very High Rating'), 0) AS high_quality_recall,
       1 - undersell_rate AS host_confidence_score
FROM {{usable_predictions}}
GROUP BY 1, 2
