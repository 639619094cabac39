-- Every cell of the listings as text, NaN as null, without the row key.
SELECT column_name, value
FROM (SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM {{listings_without_nan}})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
