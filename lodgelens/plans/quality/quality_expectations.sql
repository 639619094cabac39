-- Typical rating, price, capacity and room type against what the business expects.
WITH typed AS {{typed_listings}}, observed(check_name, observed_number, low, high) AS (
    SELECT 'median_rating', median(review_scores_rating), 4, 5 FROM typed
    UNION ALL
    SELECT 'good_rating_pct', 100 * avg((review_scores_rating >= 3.5)::INTEGER), 84.9995, 100 FROM typed
    UNION ALL
    SELECT 'median_price', median(price), 50, 300 FROM typed
    UNION ALL
    SELECT 'modal_accommodates', trunc((
        SELECT accommodates FROM typed WHERE accommodates IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )), 1, 4
), usual AS (
    SELECT room_type FROM typed WHERE room_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT check_name, observed_number, NULL::VARCHAR AS observed_text,
       CASE WHEN observed_number BETWEEN low AND high THEN 'PASS' ELSE 'FAIL' END AS status
FROM observed
UNION ALL
SELECT 'modal_room_type', NULL, max(room_type),
       CASE WHEN max(room_type) IN ('Entire home/apt', 'Private room') THEN 'PASS' ELSE 'FAIL' END
FROM usual
