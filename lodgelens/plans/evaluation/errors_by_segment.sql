-- Each run's test errors by city and by room type.
SELECT run_id, segment_kind, segment, count(*) AS n, count(*) FILTER (actual != predicted) AS errors,
       errors / n AS error_rate, error_rate / nullif(sum(errors) OVER own / sum(n) OVER own, 0) AS error_lift
FROM {{usable_predictions}} UNPIVOT INCLUDE NULLS (segment FOR segment_kind IN (city, room_type))
WHERE split_name = 'test'
GROUP BY 1, 2, 3
WINDOW own AS (PARTITION BY run_id, segment_kind)
