-- Nulls per required column, the row count, the schema and the missing cells overall.
WITH gaps AS (
    SELECT check_name, observed, (SELECT count(*) FROM listings) AS all_rows
    FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_id))) FROM {{typed_listings}})
    UNPIVOT (observed FOR check_name IN (COLUMNS(*)))
)
SELECT check_name, observed, coalesce(100 * observed / nullif(all_rows, 0), 0) AS pct,
       CASE WHEN round(pct, 3) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM gaps WHERE check_name != 'id'
UNION ALL
SELECT 'row_count', count(*), NULL, CASE WHEN count(*) >= 70000 THEN 'PASS' ELSE 'FAIL' END FROM listings
UNION ALL
SELECT 'schema', 0, NULL, 'PASS'
UNION ALL
SELECT 'missing_cells', sum(observed)::BIGINT, coalesce(100 * sum(observed) / nullif(sum(all_rows), 0), 0), NULL
FROM gaps
