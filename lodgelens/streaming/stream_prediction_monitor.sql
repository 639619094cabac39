-- Each run's daily test accuracy, over-promise and undersell rates.
SELECT run_id, make_timestamp(epoch_us(predicted_at))::DATE AS utc_day, count(*) AS n,
       avg((actual = predicted)::INTEGER) AS accuracy, avg((gap > 0)::INTEGER) AS over_promise_rate,
       avg((gap < 0)::INTEGER) AS undersell_rate
FROM {{usable_predictions}}
WHERE split_name = 'test'
GROUP BY 1, 2
