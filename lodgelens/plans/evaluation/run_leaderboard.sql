-- Every run, the finished and tested ones ranked within their experiment.
SELECT run_id, experiment, model_name, run_status, coalesce(n, 0) AS test_rows,
       accuracy AS test_accuracy, f1_macro AS test_f1_macro,
       CASE WHEN run_status = 'FINISHED' AND n > 0 THEN row_number() OVER (
           PARTITION BY experiment, run_status ORDER BY round(f1_macro, 9) DESC NULLS LAST, run_id
       ) END::INTEGER AS run_rank
FROM model_runs LEFT JOIN (SELECT * FROM {{standard_metrics}} WHERE split_name = 'test') USING (run_id)
