-- The fingerprints of place, price and room type that both sources hold.
WITH homes AS (
    SELECT true AS is_bulk, id, latitude, longitude, exp(log_price) AS amount, room_type AS written
    FROM bulk_listings
    UNION ALL
    SELECT false, try_cast(regexp_extract(listing_url, '/rooms/([0-9]+)', 1) AS BIGINT),
           latitude, longitude, price_per_night, room_type
    FROM scraped_listings
)
SELECT latitude, longitude, round(amount, 2) AS price,
       CASE WHEN wording ILIKE 'entire%' THEN 'Entire home/apt'
            WHEN wording ILIKE '%private%' OR wording ILIKE 'room' THEN 'Private room'
            WHEN wording ILIKE '%shared%' THEN 'Shared room'
            ELSE wording END AS room_type,
       count(*) FILTER (is_bulk) AS bulk_rows, count(*) FILTER (NOT is_bulk) AS scraped_rows,
       count(DISTINCT id) AS distinct_ids
FROM (SELECT *, regexp_replace(written, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS wording FROM homes)
WHERE NOT isnan(latitude + longitude + amount) AND wording IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT is_bulk) = 2
