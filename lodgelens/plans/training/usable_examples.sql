-- The examples of both sides that have every feature and the label.
SELECT *
FROM (SELECT 'train' AS split_name, * FROM train_examples UNION ALL SELECT 'test', * FROM test_examples)
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(
    accommodates + bathrooms + bedrooms + host_response_rate + price_per_bed + price_relative_to_room_type
    + log_price + log_number_of_reviews
)
