-- Each run's test scores per class, with their plain and weighted means.
WITH scores AS (SELECT * FROM {{class_scores}} WHERE split_name = 'test')
SELECT run_id, 'class' AS row_kind, label, "precision", recall, f1, support FROM scores
UNION ALL
SELECT run_id, 'macro', NULL, avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM scores GROUP BY 1
UNION ALL
SELECT run_id, 'weighted', NULL, weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM scores GROUP BY 1
