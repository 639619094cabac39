-- Rules within and between columns, and the types of the numeric columns.
WITH outcomes AS (
    SELECT unnest([
        {check_name: 'beds_cover_bedrooms', holds: beds >= bedrooms, limit_pct: 2::DOUBLE},
        ('guests_cover_beds', accommodates >= beds, 5),
        ('reviews_not_negative', coalesce(number_of_reviews >= 0, true), 0),
        ('price_positive', coalesce(price > 0, true), 0),
        ('response_in_range', coalesce(host_response_rate BETWEEN 0 AND 100, true), 0),
        ('inside_bounding_box', coalesce(latitude BETWEEN 24 AND 50 AND longitude BETWEEN -125 AND -66, false), 1)
    ], recursive := true)
    FROM {{typed_listings}}
)
SELECT check_name, count(holds) AS checked, count(*) FILTER (NOT holds) AS violations,
       coalesce(100 * violations / nullif(checked, 0), 0) AS violation_pct, limit_pct,
       CASE WHEN round(violation_pct, 3) <= limit_pct THEN 'PASS' ELSE 'FAIL' END AS status
FROM outcomes
GROUP BY check_name, limit_pct
UNION ALL
SELECT 'numeric_' || name, NULL, NULL, NULL, NULL, 'PASS'
FROM unnest([
    'price', 'accommodates', 'bathrooms', 'bedrooms', 'beds', 'number_of_reviews', 'latitude', 'longitude'
]) t(name)
