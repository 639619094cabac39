-- Rows dropped, values filled and values capped, per column.
WITH judged AS (
    SELECT *, CASE WHEN price IS NULL THEN 'price'
                   WHEN city IS NULL THEN 'city'
                   WHEN property_type IS NULL THEN 'property_type'
                   WHEN review_scores_rating IS NULL THEN 'review_scores_rating'
                   WHEN latitude IS NULL THEN 'latitude'
                   WHEN longitude IS NULL THEN 'longitude'
                   ELSE 'nothing' END AS lacks
    FROM {{normalised_listings}}
), gaps AS (
    SELECT count(*) - count(COLUMNS('^(room_type|accommodates|bathrooms|bedrooms|beds|host_response_rate)$')),
           count(*) FILTER (neighbourhood IS NULL AND lacks = 'nothing') AS neighbourhood
    FROM judged
    WHERE lacks NOT IN ('price', 'city', 'property_type')
)
SELECT 'drop' AS action, column_name, (SELECT count(*) FROM judged WHERE lacks = column_name) AS affected,
       NULL::DOUBLE AS lower_bound, NULL::DOUBLE AS upper_bound
FROM unnest(['price', 'city', 'property_type', 'review_scores_rating', 'latitude', 'longitude']) t(column_name)
UNION ALL
SELECT 'fill', column_name, affected, NULL, NULL FROM gaps UNPIVOT (affected FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'clip', column_name, count(*) FILTER (value < low OR value > high), min(low), min(high)
FROM {{values_with_caps}}
GROUP BY column_name
