-- Pearson's r of each feature with itself and with every earlier one.
WITH measured AS {{feature_values}}
SELECT a.feature AS feature_a, b.feature AS feature_b, a.feature_position AS position_a,
       b.feature_position AS position_b, if(isnan(corr(a.value, b.value)), NULL, corr(a.value, b.value)) AS r
FROM measured AS a JOIN measured AS b ON a.row_id = b.row_id AND a.feature_position <= b.feature_position
GROUP BY 1, 2, 3, 4
