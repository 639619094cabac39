-- The pairs of features whose absolute correlation exceeds 0.7.
SELECT feature_a, feature_b, r,
       (row_number() OVER (ORDER BY round(abs(r), 9) DESC, position_a, position_b))::INTEGER AS pair_rank
FROM {{feature_correlations}}
WHERE position_a < position_b AND abs(r) > 0.7
