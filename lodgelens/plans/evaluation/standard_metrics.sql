-- Accuracy and the means of the class scores, per run and split.
SELECT run_id, split_name, sum(support)::BIGINT AS n, sum(correct) / n AS accuracy,
       avg(recall) FILTER (support > 0) AS balanced_accuracy, avg("precision") AS precision_macro,
       avg(recall) AS recall_macro, avg(f1) AS f1_macro, sum(f1 * support) / n AS f1_weighted
FROM {{class_scores}}
GROUP BY 1, 2
