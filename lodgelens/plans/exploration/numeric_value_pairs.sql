-- For each pair of numeric columns, the values of the rows that have both.
WITH measured AS {{numeric_values}}
SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS x, b.value AS y
FROM measured AS a JOIN measured AS b ON a.row_id = b.row_id AND a.column_no < b.column_no
