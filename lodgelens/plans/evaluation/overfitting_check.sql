-- Each run's train and test scores, and the gap between them.
WITH scores AS {{standard_metrics}}
SELECT run_id, coalesce(train.n, 0) AS train_rows, coalesce(test.n, 0) AS test_rows,
       train.accuracy AS train_accuracy, test.accuracy AS test_accuracy,
       train.accuracy - test.accuracy AS accuracy_gap,
       train.f1_macro AS train_f1_macro, test.f1_macro AS test_f1_macro, train.f1_macro - test.f1_macro AS f1_gap
FROM (SELECT * FROM scores WHERE split_name = 'train') AS train
FULL JOIN (SELECT * FROM scores WHERE split_name = 'test') AS test USING (run_id)
