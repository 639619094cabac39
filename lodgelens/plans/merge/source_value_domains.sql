-- Each value of three columns, with its rows in either source.
WITH both_sources AS (
    SELECT 'bulk' AS source, room_type, city, host_identity_verified FROM bulk_listings
    UNION ALL
    SELECT 'scraped', room_type, city, CASE WHEN host_identity_verified THEN 'True' ELSE 'False' END
    FROM scraped_listings
)
SELECT column_name, value_text,
       count(*) FILTER (source = 'bulk') AS bulk_rows, count(*) FILTER (source = 'scraped') AS scraped_rows,
       CASE WHEN count(DISTINCT source) = 2 THEN 'both' ELSE min(source) END AS found_in
FROM both_sources UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (room_type, city, host_identity_verified))
GROUP BY column_name, value_text
