-- Precision, recall and F1 of each label of each run and split.
WITH usable AS {{usable_predictions}}, labels AS (
    SELECT DISTINCT run_id, split_name, unnest([actual, predicted]) AS label FROM usable
)
SELECT run_id, split_name, label, count(*) FILTER (actual = label) AS support,
       count(*) FILTER (actual = label AND predicted = label) AS correct,
       coalesce(correct / nullif(count(*) FILTER (predicted = label), 0), 0) AS "precision",
       coalesce(correct / nullif(support, 0), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM labels JOIN usable USING (run_id, split_name)
GROUP BY 1, 2, 3
