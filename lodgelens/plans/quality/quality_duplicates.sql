-- Rows beyond the first among equals, by three notions of equal.
WITH typed AS {{typed_listings}}, different(check_name, kinds, limit_pct) AS (
    SELECT 'whole_row', count(*), NULL FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM typed)
    UNION ALL
    SELECT 'coordinates', count(*), 1 FROM (SELECT DISTINCT latitude, longitude FROM typed)
    UNION ALL
    SELECT 'fingerprint', count(*), 0.5 FROM (SELECT DISTINCT latitude, longitude, price, room_type FROM typed)
)
SELECT check_name, all_rows - kinds AS duplicates,
       coalesce(100 * duplicates / nullif(all_rows, 0), 0) AS duplicate_pct,
       CASE WHEN duplicates = 0 OR round(duplicate_pct, 3) <= limit_pct THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT *, (SELECT count(*) FROM typed) AS all_rows FROM different)
