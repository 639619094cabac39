-- Each feature's closest earlier one, and whether it is kept.
SELECT feature_b AS feature, position_b AS feature_position, max(abs(r)) FILTER (is_earlier) AS max_abs_r,
       first(feature_a ORDER BY round(abs(r), 9) DESC, position_a) FILTER (is_earlier) AS closest_earlier,
       coalesce(max_abs_r <= 0.95, true) AS kept
FROM (SELECT *, position_a < position_b AND r IS NOT NULL AS is_earlier FROM {{feature_correlations}})
GROUP BY 1, 2
